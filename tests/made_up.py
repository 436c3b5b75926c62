"""Generators for small test tables. All claims, messages and malformed lines are synthetic.

The edge-case tables use the full schemas and cover dirty data: nulls, non-finite numbers, codes that
differ only in case, whitespace or Unicode form, ties, and one row duplicated to a third of its table.
"""

import csv
import io
from datetime import UTC, datetime, timedelta
from math import inf, nan
from pathlib import Path
from random import Random

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tabfit import claims

EDGE_CASE_CODES = (
    "a",
    " A",
    "A ",
    "é",
    "é",
    "￮",
    "\U0001f697",
    'say "no", twice',
    "it's\\",
    "${x}",
    "null",
)
EDGE_CASE_NUMBERS = (None, nan, inf, -inf, -0.0, 0.0, 1.0, -0.25, 1.5)
EDGE_CASE_LOSSES = (None, nan, inf, 0.0, -40.0, 1000.0, 1000.0)
FIRST_DAY = datetime(2025, 3, 1, tzinfo=UTC)

_SCHEMAS = {
    "claims_train": claims.LABELLED_SCHEMA,
    "claims_test": claims.UNLABELLED_SCHEMA,
    "claim_feed": claims.FEED_SCHEMA,
    "claim_settlements": claims.SETTLEMENT_SCHEMA,
}


def make_narrow_claims(n_rows: int, seed: int = 1, first_id: int = 0) -> pd.DataFrame:
    """Generate clean claims with three categorical and two numeric features. ``cat3`` and ``cont2`` do not affect the loss."""
    rng = np.random.default_rng(seed)
    df = pd.DataFrame(
        {
            "id": np.arange(n_rows) + first_id,
            "cat1": rng.choice(["A", "B"], n_rows, p=[0.7, 0.3]),
            "cat2": rng.choice(["A", "B", "C", "D"], n_rows, p=[0.4, 0.3, 0.2, 0.1]),
            "cat3": rng.choice(["A", " A", 'b,"c"'], n_rows),
            "cont1": rng.random(n_rows).round(2),
            "cont2": rng.random(n_rows).round(2),
        }
    )
    base_loss = (
        500 + 900 * (df.cat1 == "B") + 600 * df.cat2.isin(["A", "C"]) + 800 * df.cont1
    )
    return df.assign(loss=(base_loss * rng.lognormal(0, 0.2, n_rows)).round(2))


def make_edge_case_rows() -> dict[str, list[dict]]:
    """Return the rows of all seven tables in arrival order, keyed by table name."""
    rng = Random(5)
    train = [
        _make_claim(rng, claim_id) | {"loss": _make_loss(rng)}
        for claim_id in [*range(-9, 190), 2**62]
    ]
    test = [_make_claim(rng, claim_id) for claim_id in range(1000, 1080)]
    feed = _make_messages(rng, [*range(2000, 2050), 3, 4])
    return {
        "claims_train": _with_duplicates(rng, train),
        "claims_test": _with_duplicates(rng, test),
        "claim_feed": _with_duplicates(rng, feed),
        "claim_settlements": _with_duplicates(rng, _make_settlements(rng, feed)),
        "loss_estimates": _with_duplicates(
            rng, _make_estimates(rng, [row["id"] for row in train + test])
        ),
        "claim_csv_lines": _make_csv_lines(rng),
        "tree_nodes": _make_tree_nodes(rng),
    }


def write_edge_case_tables(base_dir: Path) -> None:
    for table, rows in make_edge_case_rows().items():
        midpoint = len(rows) // 2
        add_file(base_dir, table, rows[:midpoint])
        add_file(base_dir, table, rows[midpoint:])


def add_file(base_dir: Path, table: str, rows: list[dict]) -> None:
    """Atomically add a Parquet file to a table so that a running stream never reads a partial file."""
    table_dir = base_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    schema = to_arrow_schema(_SCHEMAS[table]) if table in _SCHEMAS else None
    temp_path = table_dir / "_draft"
    pq.write_table(pa.Table.from_pylist(rows, schema), temp_path)
    temp_path.rename(table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet")


def _make_claim(rng: Random, claim_id: int, dirt: float = 0.4) -> dict:
    claim = {"id": claim_id}
    for index, column in enumerate(claims.CATEGORICAL_COLUMNS):
        claim[column] = rng.choice("AAABBCD"[: 1 + index % 7])
    for column in claims.HIGH_CARDINALITY_COLUMNS:
        claim[column] = rng.choice(
            ["A", "A", None, *(f"W{rng.randrange(200)}" for _ in range(4))]
        )
    claim |= {
        column: rng.randrange(1, 40) / 40 for column in claims.NUMERIC_COLUMNS
    } | {"cont14": 0.5}
    if rng.random() < dirt:
        claim[rng.choice(["cat4", "cat5", "cat110"])] = rng.choice(
            [None, *EDGE_CASE_CODES]
        )
        claim[rng.choice(["cont1", "cont2"])] = rng.choice(EDGE_CASE_NUMBERS)
    if rng.random() < dirt / 10:
        claim["cat113"] = f'remark {claim_id}, "long": ' + "words " * 400
    return claim


def _make_loss(rng: Random) -> float | None:
    return (
        rng.choice(EDGE_CASE_LOSSES)
        if rng.random() < 0.15
        else round(rng.lognormvariate(7, 0.8), 2)
    )


def _with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    all_rows = rows + rng.sample(rows, 8) + [rows[0]] * (len(rows) // 2)
    rng.shuffle(all_rows)
    return all_rows


def _make_messages(rng: Random, claim_ids: list[int]) -> list[dict]:
    messages = []
    for message_id, claim_id in enumerate(
        claim_ids + rng.choices(claim_ids, k=30) + [claim_ids[1]] * 20
    ):
        sent_at = FIRST_DAY + timedelta(hours=12 * rng.randrange(40))
        delay = rng.choice(
            [
                timedelta(minutes=1),
                timedelta(days=1),
                timedelta(days=1, microseconds=1),
                timedelta(30),
            ]
        )
        timestamps = {
            "sent_at": None if rng.random() < 0.1 else sent_at,
            "received_at": sent_at + delay,
        }
        messages.append(
            {"message_id": message_id} | timestamps | _make_claim(rng, claim_id)
        )
    return messages


def _make_settlements(rng: Random, feed: list[dict]) -> list[dict]:
    settlements = []
    for settlement_id, message in enumerate(
        [*rng.choices(feed, k=80), {"id": 9999, "sent_at": None}]
    ):
        settled_at = (message["sent_at"] or FIRST_DAY) + timedelta(
            days=rng.choice([-2, 0, 0, 3, 10])
        )
        timestamps = {
            "settled_at": settled_at,
            "received_at": settled_at + timedelta(days=rng.choice([0, 20])),
        }
        settlements.append(
            {
                "settlement_id": settlement_id,
                "id": message["id"],
                "loss": _make_loss(rng),
            }
            | timestamps
        )
    return settlements


def _make_estimates(rng: Random, claim_ids: list[int]) -> list[dict]:
    loss_generators = {
        "varied": lambda: _make_loss(rng),
        "Varied ": lambda: _make_loss(rng),
        "coarse": lambda: rng.choice([500.0, 1500.0, 4000.0]),
        "flat": lambda: 1234.5,
    }
    return [
        {"id": claim_id, "source_name": source, "loss": generate_loss()}
        for source, generate_loss in loss_generators.items()
        for claim_id in [
            *rng.sample(claim_ids, 230),
            *rng.choices(claim_ids, k=20),
            None,
            77777,
        ]
    ]


def _make_csv_lines(rng: Random) -> list[dict]:
    def make_line(
        columns: list[str], quoting: int = csv.QUOTE_MINIMAL, **overrides: object
    ) -> str:
        claim = (
            _make_claim(rng, rng.randrange(30), dirt=0)
            | {"loss": rng.randrange(9000)}
            | overrides
        )
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="", quoting=quoting).writerow(
            claim[column] for column in columns
        )
        return buffer.getvalue()

    def make_dirty_file(columns: list[str]) -> list[str]:
        header = ",".join(columns)
        duplicate = make_line(columns)
        numbers = [
            "",
            "n/a",
            "NaN",
            "0,5",
            "1e-3",
            "+.5",
            "5.",
            "1e999",
            " 1",
            "1d",
            "Infinity",
        ]
        return [
            header,
            *(make_line(columns, cat4=code, cat116=code) for code in EDGE_CASE_CODES),
            *(make_line(columns, cont3=number) for number in numbers),
            *(
                make_line(columns, id=raw_id)
                for raw_id in ["", "-1", "x7", "007", "9" * 18, "9" * 19, "٣"]
            ),
            *(
                make_line(columns, cont5=2**31, cont6=2**63, loss=loss)
                for loss in ["", "2.5e2"]
            ),
            *[
                make_line(columns, csv.QUOTE_ALL),
                "",
                " ",
                header,
                duplicate,
                duplicate,
                f"{duplicate},1",
                duplicate[:90],
            ],
        ]

    labelled = claims.LABELLED_SCHEMA.names
    unlabelled = claims.UNLABELLED_SCHEMA.names
    files = {
        "train/dirty 100%.csv": make_dirty_file(labelled),
        "test/dirty+more.csv": make_dirty_file(unlabelled),
        "train/whole.csv": [
            ",".join(labelled),
            make_line(labelled, id=2**40),
            make_line(labelled),
        ],
        "train/header_only.csv": [",".join(labelled)],
        "train/reordered.csv": [",".join(labelled[::-1]), make_line(labelled[::-1])],
        "train/late_header.csv": ["", ",".join(labelled), make_line(labelled)],
        "test/labelled.csv": [",".join(labelled), make_line(labelled)],
    }
    return [
        {"file_name": name, "line_no": line_no, "line_text": text}
        for name, lines in files.items()
        for line_no, text in enumerate(lines, 1)
    ]


def _make_tree_nodes(rng: Random) -> list[dict]:
    def build_subtree(node_no: int, depth: int) -> list[dict]:
        node = {
            "node_no": node_no,
            "kind": "leaf",
            "feature": "",
            "threshold": 0.0,
            "left_codes": [],
        }
        node["node_value"] = rng.uniform(-200, 2000)
        if depth == 0 or (node_no > 1 and rng.random() < 0.2):
            return [node]
        feature = rng.choice(
            ["cat1", "cat4", "cat5", "cat7", "cont1", "cont1", "cont2", "cont14"]
        )
        if claims.is_category(feature):
            node |= {
                "kind": "cat",
                "feature": feature,
                "left_codes": [rng.choice("AB"), *rng.sample(EDGE_CASE_CODES, 3)],
            }
        else:
            node |= {
                "kind": "cont",
                "feature": feature,
                "threshold": rng.randrange(11) / 10,
            }
        return [
            node,
            *build_subtree(2 * node_no, depth - 1),
            *build_subtree(2 * node_no + 1, depth - 1),
        ]

    model_specs = {
        "forest": [(0.25, 4), (0.25, 0), (0.5, 3)],
        "boosted": [(1.0, 3), (0.1, 3), (0.1, 1), (0.1, 2)],
    }
    nodes = [
        {"model_name": name, "tree_no": tree_no, "tree_weight": weight} | node
        for name, trees in model_specs.items()
        for tree_no, (weight, depth) in enumerate(trees, 1)
        for node in build_subtree(1, depth)
    ]
    return [{"node_id": node_id} | node for node_id, node in enumerate(nodes)]
