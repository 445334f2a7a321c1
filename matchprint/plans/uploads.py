"""Jobs that inspect and load raw CSV uploads."""

from pyspark.sql import DataFrame, SparkSession

from matchprint.operators.matches import uploads
from matchprint.operators.matches.upload_reports import build_reports_by_folder
from matchprint.plans.definitions import HISTORY_ORDER_BY, folder
from matchprint.sources.file_tree import write_tree
from matchprint.sources.schemas import COLUMNS_BY_FILE
from matchprint.sources.scratch import create_scratch_folder
from matchprint.sources.stored import StoredTable
from matchprint.sources.tables import read_table, read_texts

_EXPECTED_SCHEMAS = ", ".join(
    f"('{name}', '{','.join(columns)}', {list(columns.values())})"
    for name, columns in COLUMNS_BY_FILE.items()
)

_VALUE_MATCHES_TYPE = r"""
    CASE type
        WHEN 'int' THEN value SIMILAR TO '-?[0-9]+' AND try_cast(value AS INT) IS NOT NULL
        WHEN 'bigint' THEN value SIMILAR TO '-?[0-9]+' AND try_cast(value AS BIGINT) IS NOT NULL
        WHEN 'double' THEN value SIMILAR TO '-?[0-9]+(\.[0-9]+)?'
        WHEN 'boolean' THEN value SIMILAR TO '[A-Za-z]+' AND lower(value) IN ('true', 'false')
        WHEN 'timestamp' THEN value SIMILAR TO '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}(Z|[+-]\d\d:[0-5]\d)'
            AND value[:4] > '0000' AND value[12:13] < '24' AND value[25:] <= '18:00'
            AND try_cast(value AS TIMESTAMPTZ) IS NOT NULL
        ELSE true
    END"""

_CSV_LINE_CTES = rf"""
split_files AS (
    SELECT *, regexp_split_to_array(regexp_replace(content, '^\x{{FEFF}}', ''), '\r?\n') AS texts
    FROM csv_uploads),
lines AS (
    SELECT *, split_part(path, '/', -1) AS kind, {folder("path")} AS folder,
           string_split(line, ',') AS f, arg_min(line, line_no) OVER (PARTITION BY path) AS header
    FROM (
        SELECT path, modified_at, unnest(texts) AS line, generate_subscripts(texts, 1)::INT AS line_no
        FROM split_files)
    WHERE line <> ''),
expected(kind, expected_header, types) AS (VALUES {_EXPECTED_SCHEMAS}),
data_lines AS (SELECT * FROM lines JOIN expected USING (kind) WHERE line <> header),
misfits AS (
    SELECT DISTINCT path, line_no, true AS has_misfit
    FROM (SELECT path, line_no, unnest(f) AS value, unnest(types) AS type FROM data_lines)
    WHERE value <> '' AND NOT {_VALUE_MATCHES_TYPE}),
checked AS MATERIALIZED (
    SELECT *, CASE WHEN header <> expected_header THEN 'bad_header'
                   WHEN len(f) <> len(types) THEN 'field_count'
                   WHEN has_misfit THEN 'bad_value' END AS reason
    FROM data_lines LEFT JOIN misfits USING (path, line_no)),
match_lines AS (
    SELECT path, folder, try_cast(f[1] AS BIGINT) AS match_id, try_cast(f[2] AS INT) AS duration_sec,
           try_cast(f[3] AS INT) AS radiant_kills, try_cast(f[4] AS INT) AS dire_kills,
           try_cast(f[5] AS BOOLEAN) AS radiant_won,
           try_cast(f[6] AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS finished_at
    FROM checked WHERE kind = 'match.csv' AND reason IS NULL),
player_lines AS (
    SELECT path, folder, modified_at, line_no, try_cast(f[1] AS BIGINT) AS player_id,
           nullif(f[2], '') AS name
    FROM checked WHERE kind = 'player.csv' AND reason IS NULL),
result_lines AS (
    SELECT folder, try_cast(f[1] AS BIGINT) AS player_id, try_cast(f[6] AS BIGINT) AS match_id,
           try_cast(f[7] AS BOOLEAN) AS is_radiant
    FROM checked WHERE kind = 'player_result.csv' AND reason IS NULL)"""


def _quarantine_table(spark: SparkSession, work_dir: str) -> StoredTable:
    return StoredTable(spark, f"{work_dir}/quarantine", key=["path"])


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column names and types of each upload to detect schema drift."""
    return uploads.infer_column_types(read_texts(spark, data_dir, "csv_uploads"))


CSV_SCHEMA_INFERENCE_SQL = f"""
WITH {_CSV_LINE_CTES},
cells AS (
    SELECT path, line = header AS is_header, unnest(f) AS value,
           generate_subscripts(f, 1)::INT AS column_no
    FROM lines WHERE len(f) = len(string_split(header, ','))),
trials AS (
    SELECT path, column_no, type, rank, bool_and({_VALUE_MATCHES_TYPE}) AS fits, count(*) AS n_values
    FROM (
        SELECT *, unnest(['int', 'bigint', 'double', 'boolean', 'timestamp', 'string']) AS type,
               unnest(range(6)) AS rank
        FROM cells WHERE NOT is_header AND value <> '')
    GROUP BY path, column_no, type, rank)
SELECT path, column_no, value AS column_name,
       coalesce(arg_min(type, rank) FILTER (fits), 'string') AS inferred_type,
       coalesce(max(n_values), 0) AS n_values
FROM cells LEFT JOIN trials USING (path, column_no)
WHERE is_header GROUP BY path, column_no, value
"""


def csv_quarantine(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid uploaded lines and return them with their rejection reasons."""
    files_df = read_texts(spark, data_dir, "csv_uploads")
    quarantine_table = _quarantine_table(
        spark, work_dir or create_scratch_folder(spark, "uploads")
    )
    uploads.quarantine_lines(
        files_df, uploads.validate_lines(files_df), quarantine_table
    )
    return quarantine_table.read()


CSV_QUARANTINE_SQL = f"""
WITH {_CSV_LINE_CTES} SELECT path, line_no, line, reason FROM checked WHERE reason IS NOT NULL
"""


def match_csv_load(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load the uploaded match files into a typed table and quarantine invalid lines."""
    work_dir = work_dir or create_scratch_folder(spark, "uploads")
    matches_table = StoredTable(spark, f"{work_dir}/uploaded_matches", key=["path"])
    files_df = read_texts(spark, data_dir, "csv_uploads")
    uploads.load_matches(files_df, matches_table, _quarantine_table(spark, work_dir))
    return matches_table.read()


MATCH_CSV_LOAD_SQL = f"WITH {_CSV_LINE_CTES} SELECT * EXCLUDE (folder) FROM match_lines"


def upload_outcomes_load(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Join each upload's three files and store the outcomes. Reloading a folder is idempotent."""
    work_dir = work_dir or create_scratch_folder(spark, "uploads")
    outcomes_table = StoredTable(spark, f"{work_dir}/uploaded_outcomes", key=["folder"])
    files_df = read_texts(spark, data_dir, "csv_uploads")
    uploads.load_outcomes(files_df, outcomes_table, _quarantine_table(spark, work_dir))
    return outcomes_table.read()


UPLOAD_OUTCOMES_LOAD_SQL = f"""
WITH {_CSV_LINE_CTES}
SELECT folder, player_id, name AS player_name, match_id, finished_at,
       is_radiant = radiant_won AS is_winner
FROM result_lines
JOIN player_lines USING (folder, player_id)
JOIN match_lines USING (folder, match_id)
"""


def player_csv_merge(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert uploaded names into the players table and return each player with this run's `status`."""
    work_dir = work_dir or create_scratch_folder(spark, "uploads")
    players_table = StoredTable(spark, f"{work_dir}/players", key=["player_id"])
    if not players_table.exists():
        players_table.replace(read_table(spark, data_dir, "players"))
    changes_df = uploads.upsert_players(
        read_texts(spark, data_dir, "csv_uploads"), players_table
    )
    return (
        players_table.read()
        .join(changes_df, "player_id", "left")
        .fillna("unchanged", ["status"])
    )


PLAYER_CSV_MERGE_SQL = f"""
WITH {_CSV_LINE_CTES},
winners AS (
    SELECT player_id, last(name ORDER BY modified_at, path, line_no) AS name
    FROM player_lines WHERE player_id IS NOT NULL AND name IS NOT NULL GROUP BY player_id)
SELECT coalesce(p.player_id, w.player_id) AS player_id, coalesce(w.name, p.name) AS name,
       CASE WHEN p.player_id IS NULL THEN 'inserted'
            WHEN w.name IS NULL OR w.name = p.name THEN 'unchanged' ELSE 'updated' END AS status
FROM players p FULL JOIN winners w ON w.player_id = p.player_id
"""


def upload_match_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage uploads as files and build both match reports for each, resolving columns by header."""
    root = create_scratch_folder(spark, "upload-files")
    write_tree(read_texts(spark, data_dir, "csv_uploads"), root)
    return build_reports_by_folder(spark, root)


def _select_by_header_sql(file_name: str, *columns: str) -> str:
    """Build a query that selects the folder and `columns`, as strings, from files named `file_name`."""
    required_columns = ", ".join(
        f"('{name}', '{COLUMNS_BY_FILE[file_name][name]}')" for name in columns
    )
    select_list = ", ".join(
        f"any_value(value) FILTER (wanted = '{name}' AND {_VALUE_MATCHES_TYPE}) AS {name}"
        for name in columns
    )
    return f"""
    SELECT folder, {select_list}
    FROM (
        SELECT *, list_position(string_split(lower(header), ','), wanted) AS place,
               nullif(f[place], '') AS value
        FROM lines, (VALUES {required_columns}) needed(wanted, type) WHERE kind = '{file_name}' AND line <> header)
    GROUP BY folder, line_no HAVING count(place) = {len(columns)}"""


UPLOAD_MATCH_REPORTS_SQL = f"""
WITH {_CSV_LINE_CTES},
participations AS MATERIALIZED (
    SELECT r.folder, r.player_id::BIGINT AS player_id, name AS player_name, r.match_id::BIGINT AS match_id,
           finished_at::TIMESTAMPTZ AS finished_at, is_radiant::BOOLEAN = radiant_won::BOOLEAN AS is_winner
    FROM ({_select_by_header_sql("player_result.csv", "player_id", "match_id", "is_radiant")}) r
    JOIN ({_select_by_header_sql("player.csv", "player_id", "name")}) p
        ON p.folder = r.folder AND p.player_id::BIGINT = r.player_id::BIGINT
    JOIN ({_select_by_header_sql("match.csv", "match_id", "radiant_won", "finished_at")}) m
        ON m.folder = r.folder AND m.match_id::BIGINT = r.match_id::BIGINT),
games AS (
    SELECT *, lag(is_winner) OVER (PARTITION BY folder, player_id, player_name {HISTORY_ORDER_BY}) AS previous
    FROM participations)
SELECT folder, 'nemesis' AS report, own.player_name, other.player_name AS nemesis_name,
       count(*) AS total_matches, count(*) FILTER (own.is_winner) AS winning_matches,
       winning_matches / total_matches AS measure
FROM participations own JOIN participations other USING (folder, match_id)
WHERE own.is_winner = NOT other.is_winner GROUP BY 1, 3, 4 HAVING count(*) >= 5
UNION ALL
SELECT folder, 'avg_winstreak_len', player_name, NULL, NULL, NULL,
       count(*) / count(*) FILTER (previous IS NOT TRUE)
FROM games WHERE is_winner GROUP BY 1, 3
"""
