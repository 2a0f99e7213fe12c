"""Small tables covering the edge cases and malformed data that the jobs must handle. All rows are synthetic."""

import json
import random
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from creditloom.columns import ENGINEERED_FEATURES
from creditloom.sources.exports import HEADER
from creditloom.sources.tables import TABLE_TYPES

NAN = float("nan")
HOT_CUSTOMER = 7

EDGE_CASE_TEXTS = (
    *(
        None,
        "",
        "NA",
        "web",
        "WEB",
        "web ",
        " web",
        "caf\u00e9",
        "cafe\u0301",
        "\uff5e",
        "\U0001f4b3",
    ),
    *(
        "a,b",
        'say "hi"',
        '"',
        "back\\slash\\",
        "two\nlines",
        "cr\r\nlf",
        "#hash",
        "a.b`c",
        "note " * 800,
    ),
)
EDGE_CASE_TIMES = (
    *(
        None,
        "",
        "pending",
        "2025",
        "2025-02-30 10:00:00",
        "0000-00-00 00:00:00",
        "2025-01-01 24:00:00",
    ),
    *(
        "12/31/2024 23:59:59",
        "02/30/2025 10:00:00",
        "2025-03-09",
        " 2025-03-09T02:30:00Z  ",
        "2025-03-09 02:30:00",
    ),
    *(
        "2024-12-31T23:30:00-05:00",
        "2025-01-01T00:10:00.123456+05:30",
        "2025-01-01T00:10:00+19:00",
    ),
)
EDGE_CASE_LINES = (
    *(
        "",
        " ",
        HEADER,
        "1,2",
        ",,,,,,,,,,",
        "1,2,3,4,t,a,b,c,d,e,f,extra",
        '1,2,"3',
        '1,2,3,4,"t"x',
        '1,2,3,4,t"x',
    ),
    *(
        '+5,-6,"1e3",007,2025-01-01," a ","NA",null,"x,""y""",\\,""',
        '1,2,"1,250.50",4',
        "1,2,3,4.5",
        "1,c-2,3,4",
    ),
    *(
        "9223372036854775808,1,1,1",
        "1,2,1e999,4",
        "1,2, 3,4",
        "1,2,Infinity,4",
        "1,2,3d,4",
        "#1,2,3,4",
        "1,2,.5,4",
    ),
)
EDGE_CASE_BODIES = (
    None,
    "",
    "null",
    "[]",
    "{}",
    '{"CustomerId": 1',
    "{'CustomerId': 1}",
    '{"CustomerId": 1} trailing',
)
EDGE_CASE_VALUES = (
    None,
    "",
    "unknown",
    "NaN",
    "12",
    "12.0",
    " 12",
    "1,200",
    12.0,
    1.5,
    True,
    [3],
    {"a": 1},
    2**63,
    -3,
)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_START = datetime(2025, 7, 1, tzinfo=UTC)


def write_table(data_dir, name, rows):
    """Write row tuples to Parquet using the schema of the named platform table."""
    schema = pa.schema(
        (field, _ARROW_TYPES[data_type])
        for field, data_type in TABLE_TYPES[name].items()
    )
    records = [dict(zip(schema.names, row)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), f"{data_dir}/{name}.parquet")


def write_edge_case_tables(data_dir):
    rng = random.Random(11)
    payments = [_make_payment(rng, i) for i in range(400)]
    payments += [
        (900, 900, None, None, None, *[None] * 6),
        (901, 900, NAN, 0, "junk", *[""] * 6),
    ]
    payments += [
        (910 + i, 901, 0.1, 1, "2025-06-01 12:40:00", *["flat"] * 6) for i in range(7)
    ]
    payments += [(920, None, -0.0, 0, "2025-06-30T23:00:00Z", *["x"] * 6)]
    payments += [
        (921, 902, None, None, "2024-01-15", *["no amounts"] * 6),
        *[payments[3]] * 200,
    ]
    feed = [
        (
            1000 - i,
            _START + timedelta(hours=rng.randrange(200)),
            *_make_payment(rng, rng.randrange(380, 470), 70),
        )
        for i in range(150)
    ]
    feed.append((2000, _START, 3, None, NAN, None, None, *["unseen"] * 6))
    labels = [
        (customer_id, rng.choice([0, 0, 1, 1, None])) for customer_id in range(8, 65)
    ]
    write_table(data_dir, "payments", rng.sample(payments, len(payments)))
    write_table(data_dir, "payment_feed", rng.sample(feed, len(feed)))
    write_table(
        data_dir,
        "risk_labels",
        [*labels, (HOT_CUSTOMER, 0), (900, 1), (901, 1), (902, 0)],
    )
    write_table(data_dir, "export_lines", _make_export_lines(rng))
    write_table(data_dir, "score_requests", _make_requests(rng))
    write_table(data_dir, "past_scores", _make_past_scores(rng))
    write_models(data_dir)


def write_models(data_dir):
    rng = random.Random(5)
    versions = [
        (4, "best_model", "Production", "random_forest"),
        (1, "best_model", "Production", "logistic_regression"),
        (3, "best_model", "Staging", "boosted_trees"),
        (9, "other", "Production", "logistic_regression"),
    ]
    rows = []
    for version_id, name, stage, family in versions:
        inputs = [
            {
                "feature": feature,
                "fill": 3.0,
                "centre": 2.5,
                "spread": 900.0,
                "weight": rng.uniform(-1, 1),
            }
            for feature in rng.sample(ENGINEERED_FEATURES, 8)
        ]
        nodes = (
            []
            if family == "logistic_regression"
            else [node for tree in (0, 2, 5) for node in _make_tree(rng, tree)]
        )
        rows.append(
            {
                "version_id": version_id,
                "model_name": name,
                "stage": stage,
                "family": family,
                "registered_at": _START,
            }
            | {
                "intercept": -0.25,
                "inputs": inputs,
                "nodes": rng.sample(nodes, len(nodes)),
            }
        )
    table = pa.Table.from_pylist(rows)
    node_type = pa.struct(
        (f.name, pa.int32() if f.type == pa.int64() else f.type)
        for f in table["nodes"].type.value_type
    )
    table = table.drop_columns("nodes").append_column(
        "nodes", table["nodes"].cast(pa.list_(node_type))
    )
    pq.write_table(table, f"{data_dir}/model_versions.parquet")


def _make_payment(rng, transaction_id, num_customers=60):
    customer_id = rng.choices(
        [HOT_CUSTOMER, None, rng.randrange(num_customers)], [33, 3, 64]
    )[0]
    # Multiples of 0.25 sum exactly as floats, so ties between customer totals do not depend on summation order.
    amount = rng.choices(
        [None, NAN, 0.0, 500.0, round(rng.lognormvariate(6, 2) * 4) / 4],
        [3, 3, 2, 20, 72],
    )[0]
    amount = -amount if amount and rng.random() < 0.2 else amount
    value = (
        None
        if rng.random() < 0.05
        else int(abs(amount)) + rng.randrange(3) if amount and amount == amount else 0
    )
    timestamp = _START - timedelta(seconds=rng.randrange(300 * 86_400))
    start_time = (
        rng.choice(EDGE_CASE_TIMES)
        if rng.random() < 0.2
        else timestamp.strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    categories = (
        rng.choice(EDGE_CASE_TEXTS if rng.random() < 0.3 else ("web", "app", "agent"))
        for _ in range(6)
    )
    return (transaction_id, customer_id, amount, value, start_time, *categories)


def _make_export_lines(rng):
    valid_lines = [
        f"{i},{i % 9},{i * 2.5},{i},2025-01-01,a,b,c,d,e,f" for i in range(30)
    ]
    exports = {
        "odd lines+50%.csv": [
            *EDGE_CASE_LINES,
            *valid_lines[:5],
            f'1,2,3,4,"{'long ""note"" ' * 500}"',
        ],
        "001": valid_lines,
        "_header_only.csv": [],
        "blank.csv": ["", ""],
    }
    lines = [
        (name, i, text)
        for name, texts in exports.items()
        for i, text in enumerate([HEADER, *texts], start=1)
    ]
    return [
        (line_id, *line) for line_id, line in enumerate(rng.sample(lines, len(lines)))
    ]


def _make_requests(rng):
    bodies = list(EDGE_CASE_BODIES)
    for i in range(160):
        fields = {
            "CustomerId": 2**62 + i,
            "TotalTransactionAmount": rng.uniform(-900, 2000),
            "AvgTransactionAmount": rng.uniform(-900, 900),
            "TransactionCount": rng.randrange(900),
            "TransactionStdAmount": rng.randrange(900),
            **{
                name: rng.randrange(30)
                for name in ("TransactionHour", "TransactionDay")
                if rng.random() < 0.8
            },
            "customerid": {"CustomerId": "nested"},
        }
        if i % 2:
            fields[rng.choice([*fields, "TransactionYear"])] = rng.choice(
                EDGE_CASE_VALUES
            )
        bodies.append(
            json.dumps(
                dict(rng.sample(list(fields.items()), len(fields))),
                indent=rng.choice([None, 1]),
            )
        )
    bodies += [
        bodies[-2],
        bodies[-2][:-1] + ', "TransactionCount": 5}',
        bodies[-2][:-1] + ', "CustomerId": null}',
    ]
    return [
        (i, _START + timedelta(minutes=rng.randrange(-100, 2000)), body)
        for i, body in enumerate(bodies)
    ]


def _make_past_scores(rng):
    scorers = {
        "fine": rng.random,
        "coarse": lambda: rng.choice([0.0, 0.25, 0.5, 0.5, 1.0, None, NAN]),
        "crowded": lambda: 0.5 + rng.random() * 1e-9,
        "constant": lambda: 0.5,
    }
    rows = [
        (name, scorer(), rng.choice([0, 0, 1, None]))
        for name, scorer in scorers.items()
        for _ in range(150)
    ]
    rows += [("one class", 0.7, 1), ("unusable", None, 1), ("unusable", 0.3, 2)]
    rows += [
        (name, score, outcome)
        for name in ("tied z", "tied a")
        for score, outcome in ((0.9, 1), (0.1, 0))
    ]
    timestamps = [_START - timedelta(minutes=1), _START, _START - timedelta(days=45)]
    return [
        (i, name, 1, rng.choice(timestamps), score, outcome)
        for i, (name, score, outcome) in enumerate(rows)
    ]


def _make_tree(rng, tree_no, node_no=0, depth=0):
    node = dict.fromkeys(
        ("tree_no", "node_no", "feature", "threshold", "left_no", "right_no", "leaf")
    )
    node |= {"tree_no": tree_no, "node_no": node_no}
    if depth >= tree_no:
        return [node | {"leaf": rng.randrange(64) / 64}]
    left, right = 3 * node_no + 2, 3 * node_no + 1
    split = {
        "feature": rng.choice(ENGINEERED_FEATURES),
        "threshold": rng.uniform(0, 0.03),
    }
    descendants = _make_tree(rng, tree_no, left, depth + 1) + _make_tree(
        rng, tree_no, right, depth + rng.choice([1, 2])
    )
    return [node | split | {"left_no": left, "right_no": right}, *descendants]
