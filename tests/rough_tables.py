"""Copy the input tables and inject edge-case values. All injected values are synthetic test data."""

import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from loanloom.sources.tables import TABLES

EDGE_CASE_TEXTS = [
    *("", " ", "NA", "10", "2", "B", "b", "Active", "amt_credit", "target"),
    *(
        "it's",
        'say "hi"',
        "back\\slash",
        "tick`",
        "${dollar}",
        "a,b",
        "two\nlines",
        "cr\r\nlf",
    ),
    *("\N{LATIN SMALL LETTER E WITH ACUTE}", "e\N{COMBINING ACUTE ACCENT}"),
    # These two sort differently by code point than by UTF-16 code unit.
    *("\N{FULLWIDTH TILDE}", "\N{GRINNING FACE}"),
]
EDGE_CASE_VALUES = {
    pa.string(): [None, *EDGE_CASE_TEXTS],
    pa.float64(): [None, math.nan, math.inf, -math.inf, 0.0, -0.0],
    pa.int64(): [None, 0, -7],
}

# Columns guaranteed to be non-null or unique, so they are excluded from edge-case injection.
PROTECTED_COLUMNS = {
    "application_train": {"sk_id_curr", "target"},
    "application_new": {"sk_id_curr"},
    "bureau": {"sk_id_bureau"},
    "previous_application": {"sk_id_prev"},
    "model_scores": {"sk_id_curr", "model_name", "scored_at"},
    "checkpoint_scores": {"sk_id_curr", "run_name", "step", "dataset"},
    "csv_files": {"file_id", "feed", "exported_at"},
}
UNIQUE_KEY_TABLES = ("application_train", "application_new", "bureau", "csv_files")


def write_dirty_tables(source_dir: Path, target_dir: Path) -> None:
    rng = random.Random(1)
    for table_name in TABLES:
        table = pq.read_table(source_dir / f"{table_name}.parquet")
        rows = table.to_pylist()
        for field in table.schema:
            if field.name not in PROTECTED_COLUMNS.get(table_name, ()):
                for row in rng.sample(rows, len(rows) // 25):
                    row[field.name] = rng.choice(
                        EDGE_CASE_VALUES.get(field.type, [None])
                    )

        if table_name == "application_train":
            for row in rows:
                row["house_type"] = row["building_2_mode"] = None
        if table_name == "application_new":
            rows[0]["sk_id_curr"] = 100_001
        if table_name not in UNIQUE_KEY_TABLES:
            # Append duplicates of one row until they make up a third of the table.
            rows += [rows[len(rows) // 2]] * (len(rows) // 2)
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema),
            target_dir / f"{table_name}.parquet",
        )
