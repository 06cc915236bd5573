"""Small test tables. All rows, including the deliberately corrupted text, are synthetic."""

import hashlib
import random
from datetime import datetime, timedelta, timezone
from itertools import count, islice
from math import inf, nan

from clanlens.schema import (
    CLAN_TYPES,
    EXPORT_COLUMNS,
    MEASURES,
    MEMBER_LEVEL,
    MEMBER_TROPHIES,
    TAG,
    TRAITS,
)
from tests.support import add_rows

START = datetime(2023, 10, 1, tzinfo=timezone.utc)
HEADER = ",".join(EXPORT_COLUMNS)

EDGE_CASE_NUMBERS = (
    *(" 7 ", "\t8\n", "+4", "007", "5.", ".5", "-.5", "12.70", "-12.7", "3.000"),
    *(
        "n/a",
        "",
        ".",
        "-",
        "1e3",
        "1,204",
        "nan",
        "１２",
        "3000000000",
        "7\x01",
        None,
        None,
        None,
    ),
)
EDGE_CASE_STRINGS = (
    *('say "hi", ok', "two\nlines", " padded ", "back\\", "null", ""),
    *("é", "e\u0301", "😀", "～"),
)


def clan(number, **overrides):
    """Build a complete raw clan row whose type and trophies are noisy functions of its traits."""
    rng = random.Random(number)
    traits = {name: rng.randrange(4 + 6 * i) for i, name in enumerate(TRAITS)}
    traits["clan_points"] = rng.randrange(50_000)
    strictness = traits["required_trophies"] + rng.gauss(0, 6)
    trophies = (
        500 + traits["clan_points"] / 20 + 9 * traits["num_members"] + rng.gauss(0, 90)
    )
    row = {
        TAG: f"#C{number}",
        "clan_name": f"Clan {number % 17}",
        "clan_description": None,
        "clan_badge_url": f"https://badges.example/{number % 5}.png",
        "war_frequency": rng.choice(["weekly", "seldom", "off"]),
        "clan_war_league": rng.choice(["Unplaced", "Flint"]),
        "capital_league": rng.choice(["Unplaced", "Clay"]),
        "clan_location": rng.choice(["North", "North", "South", "", None]),
        "clan_type": CLAN_TYPES[(strictness > 15) + (strictness > 22)],
        "isfamilyfriendly": rng.choice(["True", "False"]),
        **{name: str(value) for name, value in traits.items()},
        MEMBER_LEVEL: f"{trophies / 20 + rng.gauss(0, 9):.1f}",
        MEMBER_TROPHIES: f"{trophies:.1f}",
    }
    return row | overrides


def tags_for_split(split, n):
    """Return the first ``n`` tags that hash to the given split, 'train' or 'test'."""

    def assign_split(tag):
        tag_hash = int(hashlib.md5(f"202310:{tag}".encode()).hexdigest()[:8], 16)
        return "train" if tag_hash % 100 < 80 else "test"

    return list(
        islice(
            (tag for tag in map("#C{}".format, count()) if assign_split(tag) == split),
            n,
        )
    )


def dirty_clans(n, copies=None):
    """Build clans with nulls, malformed values, duplicate tags and an all-null row.

    By default, about a third of the rows are exact duplicates.
    """
    rng = random.Random(n)
    rows = [clan(number) for number in range(n)]
    for row in rows:
        for name in EXPORT_COLUMNS[1:]:
            if rng.random() < 0.06:
                edge_cases = (
                    EDGE_CASE_NUMBERS
                    if name in MEASURES
                    else (*EDGE_CASE_STRINGS, "OPEN", "true", None, None)
                )
                row[name] = rng.choice(edge_cases)
    duplicate_tag_rows = [
        rows[1] | {"war_wins": None},
        rows[2] | {"clan_name": "Renamed", "clan_level": "9"},
    ]
    missing_tag_rows = [
        clan(n, clan_tag=None),
        clan(n + 1, clan_tag=""),
        dict.fromkeys(EXPORT_COLUMNS),
    ]
    return rows + duplicate_tag_rows + missing_tag_rows + [rows[0]] * (copies or n // 2)


def update(update_id, tag, hour=0, **overrides):
    """Build a complete typed update, fetched and received ``hour`` hours after ``START``."""
    raw = clan(update_id + 10_000)
    row = raw | {name: int(raw[name]) for name in TRAITS}
    row |= {
        "update_id": update_id,
        "fetched_at": START + timedelta(hours=hour),
        "received_at": START + timedelta(hours=hour),
        TAG: tag,
        "isfamilyfriendly": raw["isfamilyfriendly"] == "True",
        MEMBER_LEVEL: float(raw[MEMBER_LEVEL]),
        MEMBER_TROPHIES: float(raw[MEMBER_TROPHIES]),
    }
    return row | overrides


def dirty_updates(n):
    """Build updates in arrival order, with late events, tied timestamps and redeliveries.

    The keys are skewed: a third of the updates belong to one clan.
    """
    rng = random.Random(n)
    rows = []
    for update_id in range(n):
        tag = "#C0" if update_id % 3 == 0 else f"#C{rng.randrange(3 * n)}"
        received_at = START + timedelta(days=10, hours=update_id)
        row = update(
            update_id, tag, hour=rng.randrange(0, 240, 6), received_at=received_at
        )
        for name in EXPORT_COLUMNS[1:]:
            if rng.random() < 0.03:
                row[name] = None
        if rng.random() < 0.15:
            row[MEMBER_TROPHIES] = rng.choice([nan, inf, -inf, -7.9])
            row[MEMBER_LEVEL] = rng.choice([nan, 3e9, -0.5])
            row["clan_type"], row["clan_level"] = rng.choice(["OPEN", ""]), 99
        rows.append(row)
    return rows + rng.sample(rows, n // 5)


def csv_record(row, columns=EXPORT_COLUMNS):
    """Serialize a raw clan row as one CSV record."""

    def format_field(text):
        if text is not None and (text == "" or set(text) & set(',"\r\n')):
            return '"' + text.replace('"', '""') + '"'
        return text or ""

    return ",".join(format_field(row[name]) for name in columns)


def dirty_csv_files(n):
    """Return the records of several export files, keyed by file name."""
    records = [csv_record(row) for row in dirty_clans(n)]
    valid_record = csv_record(clan(n))
    malformed = [
        "#SHORT,only two",
        valid_record + ",",
        valid_record + ",x,y",
        ",no tag and short",
    ]
    return {
        "a.csv": [HEADER, *records[: n // 2], "   ", *malformed],
        "b.csv": [HEADER, *records[n // 2 :], HEADER],
        "header_only.csv": [HEADER],
        "other_header.csv": [HEADER.replace("war_wins", "victories"), valid_record],
    }


def record_rows(files):
    """Convert export file records to rows of the clan_csv table."""
    pairs = [(name, text) for name, texts in files.items() for text in texts]
    return [
        {"record_id": record_id, "file_name": name, "csv_text": text}
        for record_id, (name, text) in enumerate(pairs)
    ]


def write_csv_files(out_dir, files):
    """Write the export files to ``out_dir`` and return its path."""
    out_dir.mkdir(parents=True, exist_ok=True)
    for name, records in files.items():
        (out_dir / name).write_bytes(
            "".join(f"{record}\n" for record in records).encode()
        )
    return str(out_dir)


def dirty_scores(n, classify):
    """Build prediction logs for three models, plus a fourth with no valid rows."""
    rng = random.Random(n)
    rows = []
    for score_id in range(n):
        model = rng.choice(["good", "good", "three", "always", "broken"])
        row = {
            "score_id": score_id,
            "scored_at": START + timedelta(hours=rng.randrange(0, 72, 5)),
            "model_name": model,
            TAG: f"#S{rng.randrange(n // 10)}",
            "clan_location": rng.choice(["North", "north", "", None]),
        }
        if classify:
            label = rng.randrange(3 if model == "three" else 2)
            score = (
                0.5
                if model == "always"
                else round(0.3 * (label == 1) + 0.7 * rng.random(), 2)
            )
            prediction = {"good": int(score > 0.5), "three": rng.randrange(-1, 3)}.get(
                model, 1
            )
            edge_cases = [
                None,
                [],
                [1.0],
                [0.5, None],
                [0.0, nan],
                [0.0, inf],
                [0.0, 7.0],
                [0.0, -0.0],
            ]
            row["probability"] = (
                rng.choice(edge_cases) if rng.random() < 0.1 else [1 - score, score]
            )
        else:
            label = rng.randrange(3000)
            prediction = rng.choice([label + rng.gauss(0, 50)] * 12 + [nan, inf])
        row["label"] = None if model == "broken" or rng.random() < 0.05 else label
        row["prediction"] = None if rng.random() < 0.05 else prediction
        rows.append(row)
    return rows + rng.sample(rows, n // 10)


def write_edge_case_tables(data_dir):
    """Write all five tables, each split across two Parquet files."""
    tables = {
        "clans": dirty_clans(400),
        "clan_csv": record_rows(dirty_csv_files(300) | {"blank.csv": ["", None]}),
        "clan_updates": dirty_updates(150),
        "type_scores": dirty_scores(400, classify=True),
        "trophy_scores": dirty_scores(200, classify=False),
    }
    for name, rows in tables.items():
        add_rows(data_dir, name, rows[::2])
        add_rows(data_dir, name, rows[1::2])
