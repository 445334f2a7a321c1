"""Small tables covering the data quality issues and skew patterns that the library must handle.

All names, code and malformed CSV text are synthetic test data.
"""

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

START = datetime(2025, 8, 31, 22, tzinfo=UTC)
GUEST_PLAYER_ID = 1
BOM, EMOJI, NO_BREAK_SPACE, LINE_SEPARATOR = map(chr, (0xFEFF, 0x1F3B2, 0xA0, 0x2028))

_TIME = pa.timestamp("us", "UTC")
_INT = pa.int32()
_LONG = pa.int64()
_TEXT, _FLAG = pa.string(), pa.bool_()
_MATCH_SCHEMA = {
    "match_id": _LONG,
    "duration_sec": _INT,
    "radiant_kills": _INT,
    "dire_kills": _INT,
    "radiant_won": _FLAG,
    "finished_at": _TIME,
}
_FILE_SCHEMA = {"path": _TEXT, "content": _TEXT}
SCHEMAS = {
    "players": {"player_id": _LONG, "name": _TEXT},
    "game_matches": _MATCH_SCHEMA,
    "player_results": {"player_id": _LONG}
    | dict.fromkeys(["gold", "kill", "death", "assist"], _INT)
    | {"match_id": _LONG, "is_radiant": _FLAG, "pos": _INT},
    "match_changes": {"change_id": _LONG}
    | _MATCH_SCHEMA
    | {"is_deleted": _FLAG, "changed_at": _TIME},
    "csv_uploads": _FILE_SCHEMA | {"modified_at": _TIME},
    "source_files": _FILE_SCHEMA | {"modified_at": _TIME},
    "source_changes": {"change_id": _LONG}
    | _FILE_SCHEMA
    | {"is_deleted": _FLAG, "modified_at": _TIME},
    "starter_files": _FILE_SCHEMA,
    "known_snippets": {"snippet_id": _LONG, "content": _TEXT},
    "pair_reviews": {
        "review_id": _LONG,
        "inspected": _TEXT,
        "instance": _TEXT,
        "is_copy": _FLAG,
        "reviewed_at": _TIME,
    },
    "documents": {"doc_id": _LONG, "text": _TEXT},
}

EDGE_CASE_NAMES = [
    *("guest", None, None, "", "null", "twin", "twin", "Twin", " twin", "twin ", "007"),
    *('a, "b"', "\\", '\\"', '"', '""', "#hash", "two\nlines", "cr\rlf\r\n", "\t", " "),
    *(f"{EMOJI}z", chr(0xFF21), f"{BOM}x", "nul\0", "игрок"),
]

EDGE_CASE_CODE = [
    *(
        "",
        " ",
        "\n\t\r\n",
        "/* only a comment */",
        "// one\r// still one",
        "x",
        "short",
        "a" * 90,
    ),
    *(
        "it's Bo's",
        'f("", "") + ""a\\"b"" + """"',
        "c = '\\''; d = '\\\n'; e",
        "a /* open",
    ),
    'u = "http://host/*x"; v = 1; /* y */ w = 2;\nnext',
    f"{BOM}int{NO_BREAK_SPACE}{EMOJI}é = 1;{LINE_SEPARATOR}\x1c// тест\r\nreturn значение;"
    * 3,
]


def write_tables(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every table to `data_dir` as Parquet. Tables missing from `tables` are written empty."""
    for name, columns in SCHEMAS.items():
        rows = [dict(zip(columns, row, strict=True)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(columns)), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def _generate_league_tables(rng: random.Random) -> dict[str, list[tuple]]:
    def maybe_nullify(value):
        return None if rng.random() < 0.03 else value

    def generate_match_stats():
        finished_at = START + timedelta(
            days=rng.choice([0, 1, 30, 31, 92]), hours=rng.randrange(9)
        )
        values = (
            rng.choice([-1, 0, 1799, 1800, 2700]),
            rng.randrange(12),
            rng.randrange(30),
        )
        return tuple(map(maybe_nullify, (*values, rng.random() < 0.55, finished_at)))

    def generate_result(player_id, match_id, is_radiant, pos):
        stats = rng.randrange(-1, 900), *(rng.randrange(4) for _ in range(3))
        return tuple(map(maybe_nullify, (player_id, *stats, match_id, is_radiant, pos)))

    players = [
        *enumerate(EDGE_CASE_NAMES, start=1),
        (-5, "negative"),
        (2**40, "large"),
        (77, "idle"),
    ]
    player_ids = [player_id for player_id, _ in players[1:-1]] + [999]
    matches = [(match_id, *generate_match_stats()) for match_id in range(1, 91)]
    results = []
    for match_id in [*range(1, 86), 500]:
        lineup = rng.sample(player_ids[:12] if match_id % 3 else player_ids, 10)
        for index, player_id in enumerate(lineup):
            account_id = GUEST_PLAYER_ID if rng.random() < 0.3 else player_id
            results.append(
                generate_result(
                    account_id,
                    match_id,
                    index < 5,
                    rng.choice([index % 5 + 1] * 30 + [0, 6]),
                )
            )
    for match_id in range(1, 8):
        results += [
            generate_result(player_id, match_id, True, 1)
            for player_id in player_ids[14:21]
        ]
    results += [
        generate_result(rng.choice(player_ids[:11]), 8, rng.random() < 0.5, 2)
        for _ in range(90)
    ]
    results += [(3, 5, 1, 1, 1, 9, True, 1)] * 70 + rng.sample(results, 15)
    for duplicate_id, original_id in ((101, 20), (102, 20), (103, 8)):
        matches.append((duplicate_id, *matches[original_id - 1][1:]))
        results += [
            (*row[:5], duplicate_id, *row[6:])
            for row in results
            if row[5] == original_id
        ]
    matches.append((104, *matches[19][1:]))
    results.append(generate_result(2, 104, True, 1))
    rng.shuffle(results)

    changes = []
    for change_id in range(60):
        is_deleted = rng.random() < 0.25
        match_stats = (None,) * 5 if is_deleted else generate_match_stats()
        match_id = rng.choice([8, 8, 500, 600, *range(1, 30)])
        changes.append(
            (
                change_id,
                match_id,
                *match_stats,
                is_deleted,
                START + timedelta(days=rng.randrange(3)),
            )
        )
    return {
        "players": players,
        "game_matches": matches,
        "player_results": results,
        "match_changes": changes + changes[::7],
    }


def _generate_uploads() -> list[tuple]:
    match_header = ",".join(_MATCH_SCHEMA)
    result_header = ",".join(SCHEMAS["player_results"])
    timestamps = [
        *(
            "2025-03-09T21:05:00.000+03:00",
            "2024-02-29T00:00:59.999Z",
            "2025-12-31T23:59:00.000-11:30",
        ),
        *(
            "2025-02-29T10:00:00.000Z",
            "2025-01-01T24:00:00.000Z",
            "2025-01-01T10:00:60.000Z",
            "",
        ),
        *(
            "2025-01-01T10:00:00Z",
            "2025-01-01t10:00:00.000z",
            "2025-01-01T10:00:00.000+25:00",
        ),
    ]
    numbers = [
        "-0",
        "007",
        "2147483647",
        "2147483648",
        "+1",
        " 1",
        "1.0",
        "1e3",
        "-",
        "٣",
        "1\r",
        "",
    ]
    match_lines = [
        *(f"{i},60,1,2,tRuE,{timestamp}" for i, timestamp in enumerate(timestamps)),
        *(f"2,{number},1,2,false," for number in numbers),
        *(
            "9223372036854775808,1,1,1,true,",
            "3,1,1,1,yes,",
            "3,1,1",
            "3,1,1,1,true,,",
            ",,,,,",
            match_header,
        ),
    ]
    files = {
        "a/match.csv": BOM + "\r\n".join(["", match_header, "", *match_lines]),
        "a/player.csv": "player_id,name\n1,new\n1, newer \n2,named\n5,null\n7,\n,x\n4000,Ann\nq,r\n",
        "a/player_result.csv": f"{result_header}\n1,1,1,1,1,0,true,1\n7,,,,,2,,\n,1,1,1,1,1,true,1\n1,1",
        "b/match.csv": ",".join(reversed(_MATCH_SCHEMA)) + "\n1,2,3,4,true,\n",
        "b/player.csv": "player_id,name\n2,other\n\n \n",
        "b/player_result.csv": f"{result_header}\n2,1,1,1,1,0,true,1\r",
        "c/match.csv": "",
        "c/player.csv": BOM + "\n\n",
        "c/Match.csv": "x,x,,y\n1.5,99999999999,true,1.\n-2,1,FALSE,2\n",
        "player.csv": "player_id,name",
    }
    return [(path, content, START) for path, content in files.items()]


def _generate_corpus_tables(rng: random.Random) -> dict[str, list[tuple]]:
    def generate_word():
        return "".join(rng.choices("abcdefghiklmnoprstuж", k=rng.randrange(3, 9)))

    def generate_line():
        templates = [
            "var {} = {}.Count({});",
            "if ({} > {}) return {};",
            "{}({}); // {}",
            "{} /* {}\n*/ += {};",
        ]
        return (
            "    "
            + rng.choice(templates).format(
                generate_word(), generate_word(), generate_word()
            )
            + rng.choice(["\n", "\r\n"])
        )

    def generate_code(num_lines):
        return "".join(generate_line() for _ in range(num_lines))

    def generate_timestamp():
        return START + timedelta(hours=rng.randrange(8))

    starter_code = generate_code(5)
    common_code = generate_code(12)
    snippet = generate_code(6)
    fragments = [generate_code(6) for _ in range(8)]
    files = {f"hot/copy{i:02d}.cs": common_code + f"// {i % 3}" for i in range(30)}
    files |= {
        f"hot/mix{i}.cs": starter_code + "".join(rng.sample(fragments, 1 + i % 4))
        for i in range(16)
    }
    files |= {
        "hot/a_empty.cs": "",
        "hot/start.cs": starter_code,
        "hot/more.cs": common_code + generate_code(2),
    }
    files |= {
        f"unlike/{i:02d}.cs": generate_word() + generate_word() for i in range(24)
    } | {"unlike/00.cs": ""}
    files |= {f"blank/{i:02d}.cs": "// nothing" for i in range(23)}
    files |= {
        f"tricky{i % 2}/{i}.cs": text for i, text in enumerate(EDGE_CASE_CODE * 2)
    }
    for task in range(3):
        shared_code = generate_code(8)
        files |= {
            f"t/{task}/ann.cs": shared_code + snippet * task,
            f"t/{task}/bo.cs": shared_code + generate_code(task * 4),
        }
        files |= {
            f"t/{task}/ann.cs.bak": shared_code,
            f"t/{task}/cy.CS": generate_code(9) + snippet,
        }
    edge_case_paths = [
        "_hidden.cs",
        ".dot.cs",
        "a (2)+%20[x]{y}*.cs",
        "x.gz",
        "k=v/ж.cs",
        "a:b.cs",
        EMOJI,
    ]
    files |= {path: fragments[0] + generate_code(1) for path in edge_case_paths}
    rows = [(path, content, generate_timestamp()) for path, content in files.items()]
    chain_lines = [generate_line() for _ in range(60)]
    rows += [
        (
            f"c{i % 4}/{i}.cs",
            "".join(chain_lines[2 * i :][:20]),
            START + timedelta(days=i),
        )
        for i in range(20)
    ]

    paths = [row[0] for row in rows]
    changes = []
    for change_id in range(70):
        path = rng.choice(
            ["t/0/ann.cs"] * 30
            + ["new/a.cs", "new/b.cs", "hot/late.cs"] * 3
            + paths[::5]
        )
        content = rng.choice(
            [
                common_code,
                fragments[1],
                snippet,
                "",
                None,
                generate_code(3),
                files["t/0/ann.cs"],
            ]
        )
        is_deleted = rng.random() < 0.2
        changes.append(
            (
                change_id,
                path,
                None if is_deleted else content,
                is_deleted,
                generate_timestamp(),
            )
        )
    reviews = []
    for review_id in range(120):
        index = rng.randrange(len(paths))
        is_copy = rng.choice([index < 30] * 6 + [True, None])
        reviewed_at = datetime(2026, rng.choice([3, 4]), 1, tzinfo=UTC)
        other_path = rng.choice([paths[index - 1]] * 8 + [paths[index], "gone"])
        reviews.append((review_id, paths[index], other_path, is_copy, reviewed_at))
    return {
        "source_files": rows,
        "source_changes": changes + changes[::6],
        "starter_files": [
            ("hot/S.cs", starter_code),
            ("hot/T.cs", fragments[2]),
            ("t/0/S.cs", ""),
            ("no/S.cs", "x"),
        ],
        "known_snippets": list(
            enumerate([snippet, snippet, "/* empty */", common_code, fragments[3]])
        ),
        "pair_reviews": reviews,
        "documents": list(enumerate([None, *(row[1] for row in rows)])),
    }


def write_edge_case_tables(data_dir: Path, seed: int = 11) -> str:
    """Write the edge-case tables to `data_dir` and return its path."""
    rng = random.Random(seed)
    return write_tables(
        data_dir,
        _generate_league_tables(rng)
        | _generate_corpus_tables(rng)
        | {"csv_uploads": _generate_uploads()},
    )
