"""DuckDB common table expressions (CTEs) and SQL fragments shared by multiple jobs."""

HISTORY_ORDER_BY = "ORDER BY finished_at NULLS FIRST, match_id, is_winner NULLS FIRST"


def build_participations_cte(matches_table: str) -> str:
    """Build the `participations` CTE for the given match table."""
    return f"""
participations AS (
    SELECT r.*, p.name AS player_name, m.duration_sec,
           m.finished_at AT TIME ZONE 'UTC' AS finished_at,
           r.is_radiant = m.radiant_won AS is_winner
    FROM player_results r JOIN players p USING (player_id) JOIN {matches_table} m USING (match_id))"""


PARTICIPATIONS = build_participations_cte("game_matches")

CHANGED_MATCHES = """
changed_matches AS (
    SELECT * FROM (
        SELECT * FROM (FROM game_matches UNION ALL BY NAME FROM match_changes)
        QUALIFY row_number() OVER (
            PARTITION BY match_id ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1)
    WHERE is_deleted IS NOT TRUE)"""

MEETINGS = """
meetings AS (
    SELECT own.*, other.player_id AS opponent_id, other.pos AS opponent_pos,
           other.gold AS opponent_gold
    FROM participations own JOIN participations other USING (match_id)
    WHERE own.is_winner = NOT other.is_winner AND own.player_id <> other.player_id)"""

RECORDS = f"""{MEETINGS},
records AS (
    SELECT player_id, opponent_id, count(*) AS total_matches,
           sum(is_winner::INT)::BIGINT AS winning_matches,
           winning_matches / total_matches AS win_rate
    FROM meetings GROUP BY player_id, opponent_id HAVING count(*) >= 5)"""

RUNS = f"""
games AS (
    SELECT *, row_number() OVER (PARTITION BY player_id {HISTORY_ORDER_BY}) AS game_no FROM participations),
islands AS (
    SELECT *, CASE WHEN is_winner IS NULL THEN game_no ELSE game_no - row_number() OVER (
        PARTITION BY player_id, is_winner ORDER BY game_no) END AS island
    FROM games),
runs AS (
    SELECT player_id, player_name, is_winner, island, count(*) AS length,
           min(game_no) AS first_game, max(game_no) AS last_game,
           first(match_id ORDER BY game_no) AS first_match_id,
           first(finished_at ORDER BY game_no) AS started_at,
           last(finished_at ORDER BY game_no) AS ended_at
    FROM islands GROUP BY ALL)"""

TEAMS = """
members AS (
    SELECT DISTINCT match_id, is_winner, player_id FROM participations WHERE is_winner IS NOT NULL),
own_teams AS (
    SELECT player_id, count(*) AS teams, avg(is_winner::INT) AS win_rate FROM members GROUP BY ALL),
teammates AS (
    SELECT a.player_id AS player_a, b.player_id AS player_b, count(*) AS teams,
           sum(is_winner::INT)::BIGINT AS wins
    FROM members a JOIN members b USING (match_id, is_winner)
    WHERE a.player_id < b.player_id GROUP BY ALL HAVING count(*) >= 5)"""

WHITESPACE = (
    r"[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
IGNORED_SPAN = "|".join(
    [r'""(?:\\.|[^"\\])*""', r"''(?:\\.|[^''\\])*''", r"//[^\n]*", r"/\*(?s:.*?)\*/"]
)

CURRENT_FILES = """
current_files AS (
    SELECT * FROM (
        SELECT * FROM (FROM source_files UNION ALL BY NAME FROM source_changes)
        QUALIFY row_number() OVER (
            PARTITION BY path ORDER BY modified_at DESC, change_id DESC NULLS LAST) = 1)
    WHERE is_deleted IS NOT TRUE)"""


def stripped(content: str) -> str:
    """Return a SQL expression that removes all matches of `IGNORED_SPAN`."""
    return f"regexp_replace({content}, '{IGNORED_SPAN}', '', 'g')"


def collapsed(content: str) -> str:
    """Return a SQL expression that collapses each run of whitespace to a single space."""
    return f"regexp_replace(coalesce({content}, ''), '{WHITESPACE}+', ' ', 'g')"


NORMALIZED = collapsed(stripped("content"))


def folder(path: str) -> str:
    """Return a SQL expression that extracts the parent folder from a path."""
    return f"regexp_replace({path}, '/?[^/]*$', '')"


def solution(path: str) -> str:
    """Return a SQL expression that extracts the solution name from a path."""
    return f"split_part(split_part({path}, '/', -1), '.cs', 1)"


def percent(numerator: str, denominator: str) -> str:
    """Return a SQL expression for a whole percentage, rounded half up using integer arithmetic."""
    return f"((200 * {numerator} + {denominator}) // (2 * nullif({denominator}, 0)))"


def build_murmur3_query(strings_table: str) -> str:
    """Build a (`string`, `hash`) query with Spark's 32-bit Murmur3 hash of each distinct `string`.

    Arithmetic uses unsigned 64-bit integers modulo 2^32. Multiplying by 2^32 + 1 copies a 32-bit
    word into the upper half, so a rotation can be implemented as a right shift.
    """
    modulus = 2**32

    def rotate_left(value: str, bits: int) -> str:
        return f"((({value}) * {modulus + 1}::UBIGINT) >> {32 - bits}) % {modulus}::UBIGINT"

    def multiply(value: str, factor: int) -> str:
        return f"(({value}) * {factor}::UBIGINT) % {modulus}::UBIGINT"

    mixed_block = multiply(rotate_left(multiply("block", 0xCC9E2D51), 15), 0x1B873593)
    mixed_state = f"({multiply(rotate_left(f'xor(state, {mixed_block})', 13), 5)} + {0xE6546B64}::UBIGINT)"
    return f"""
    WITH encoded AS (
        SELECT string, strlen(string) AS n, list_transform(
            regexp_extract_all(hex(string), '..'), lambda byte: ('0x' || byte)::BIGINT) AS b
        FROM (SELECT DISTINCT string FROM {strings_table})),
    blocks AS (
        SELECT string, n, (
            list_transform(range(n // 4), lambda i:
                b[4 * i + 1] + (b[4 * i + 2] << 8) + (b[4 * i + 3] << 16) + (b[4 * i + 4] << 24))
            || list_transform(b[n // 4 * 4 + 1:], lambda byte:
                if(byte < 128, byte, byte + {modulus - 256})))::UBIGINT[] AS blocks
        FROM encoded),
    mixed AS (
        SELECT string, xor(n::UBIGINT, list_reduce(
            [42::UBIGINT] || blocks, lambda state, block: {mixed_state} % {modulus}::UBIGINT)) AS h
        FROM blocks),
    spread AS (SELECT string, {multiply("xor(h, h >> 16)", 0x85EBCA6B)} AS h FROM mixed),
    respread AS (SELECT string, {multiply("xor(h, h >> 13)", 0xC2B2AE35)} AS h FROM spread)
    SELECT string, ((xor(h, h >> 16)::BIGINT + {modulus // 2}) % {modulus} - {modulus // 2})::INT AS hash
    FROM respread"""


def build_substrings_query(texts_table: str, length: int) -> str:
    """Build a query for the substring `string` at every `position` of each (`doc`, `text`) row."""
    return f"""
    SELECT doc, (start + i)::INT AS position, substr(piece, i + 1, {length}) AS string
    FROM (
        SELECT doc, start, piece, unnest(range(least(64, length(piece)))) AS i
        FROM (
            SELECT doc, start, substr(text, start + 1, {63 + length}) AS piece
            FROM (SELECT doc, text, unnest(range(0, length(text), 64)) AS start FROM {texts_table})))"""


def build_winnowing_ctes(
    prefix: str, texts_query: str, k: int = 10, w: int = 10
) -> str:
    """Build one `<prefix>_...` CTE per winnowing stage from a query of (`doc`, `text`) rows."""
    return f"""
{prefix}_texts AS MATERIALIZED ({texts_query}),
{prefix}_substrings AS MATERIALIZED ({build_substrings_query(f"{prefix}_texts", k)}),
{prefix}_grams AS (
    SELECT doc, position, string AS k_gram, length(string) = {k} OR position = 0 AS is_kept,
           hash AS gram_hash
    FROM {prefix}_substrings JOIN ({build_murmur3_query(f"{prefix}_substrings")}) USING (string)),
{prefix}_windows AS (
    SELECT doc, position AS window_position, count(*) OVER ahead AS width,
           (2147483647 - (min(gram_hash * 4294967296 + (2147483647 - position)) OVER ahead
               & 4294967295))::INT AS min_position
    FROM {prefix}_grams WHERE is_kept
    WINDOW ahead AS (PARTITION BY doc ORDER BY position ROWS BETWEEN 0 PRECEDING AND {w - 1} FOLLOWING)),
{prefix}_prints AS MATERIALIZED (
    SELECT * FROM {prefix}_grams SEMI JOIN (
        SELECT doc, min_position AS position FROM {prefix}_windows
        WHERE width = {w} OR window_position = 0) USING (doc, position)),
{prefix}_counts AS MATERIALIZED (
    SELECT doc, gram_hash, count(*) AS occurrences FROM {prefix}_prints GROUP BY ALL),
{prefix}_sizes AS (
    SELECT doc, count(position) AS size
    FROM {prefix}_texts LEFT JOIN {prefix}_prints USING (doc) GROUP BY doc)"""


def build_overlap_cte(cte_name: str, inspected_table: str, instance_table: str) -> str:
    """Build a CTE that joins two hash-count tables to find document pairs sharing at least one hash."""
    return f"""
{cte_name} AS (
    SELECT *, shared / size AS containment
    FROM (
        SELECT a.doc AS inspected, b.doc AS instance,
               sum(least(a.occurrences, b.occurrences))::BIGINT AS shared
        FROM {inspected_table} a JOIN {instance_table} b USING (gram_hash) GROUP BY ALL)
    JOIN (
        SELECT doc AS inspected, sum(occurrences)::BIGINT AS size FROM {inspected_table} GROUP BY ALL)
    USING (inspected))"""


def build_report_ctes(prefix: str) -> str:
    """Build the CTEs for `<prefix>_report`: all ordered file pairs per folder, with rounded scores."""
    return f"""{build_overlap_cte(f"{prefix}_overlaps", f"{prefix}_counts", f"{prefix}_counts")},
{prefix}_report AS (
    SELECT a.doc AS inspected_path, b.doc AS instance_path, {folder("a.doc")} AS folder,
           coalesce(o.shared, 0) AS shared,
           {percent("coalesce(o.shared, 0)", "a.size")} / 100 AS plagiarism_measure
    FROM {prefix}_sizes a
    JOIN {prefix}_sizes b ON {folder("a.doc")} = {folder("b.doc")} AND a.doc <> b.doc
    LEFT JOIN {prefix}_overlaps o ON o.inspected = a.doc AND o.instance = b.doc)"""


FILES = build_winnowing_ctes(
    "file", f"SELECT path AS doc, {NORMALIZED} AS text FROM source_files"
)
CURRENT = f"""{CURRENT_FILES},
{build_winnowing_ctes("current", f"SELECT path AS doc, {NORMALIZED} AS text FROM current_files")}"""

FILE_PAIRS = f"""{FILES}, {build_report_ctes("file")},
file_pairs AS (
    SELECT inspected AS inspected_path, instance AS instance_path, shared, size, containment,
           {folder("inspected")} = {folder("instance")} AS in_one_folder
    FROM file_overlaps WHERE inspected <> instance)"""
