"""Generate small input tables from low-cardinality value sets, so nulls, duplicates, ties and cycles are common.

All data here is synthetic test data, including the deliberately malformed CSV and JSON.
"""

from __future__ import annotations

import csv
import io
import json
from collections.abc import Iterator
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import count, product
from pathlib import Path
from random import Random

from tests.brute_force import build_event_document
from tests.support import write_rows

NAMES = [
    "A",
    "B",
    "C",
    "a",
    " A",
    "value",
    "x.y",
    "q`r",
    "É区",
    "E区",
    "c,d",
    'say "hi"',
]
NAMES += ["LONG_NAME", "LNG_NAME_", "", None]
TYPES = [
    "int",
    " Bigint\t",
    "\xa0date",
    "DATETIME",
    "varchar2(3)",
    "char",
    "decimal(9, 2)",
    "blob",
    "\u2003",
    "",
    None,
]
MAPPINGS = ["Direct Mapping"] * 5 + [
    "direct mapping",
    "Direct Mapping ",
    "Composite Key",
    "",
    None,
]
CONDITIONS = [None] * 6 + ["", " ", "A", "A, B", "A,,B", "\tB\xa0,value,B", "missing,"]
DETAILS = [None, "", " ", "plain", "two\r\nlines", 'back\\slash, "quoted"\n']
CELLS = ["", "7", "-011", "10", " 10.5 ", "1e2", ".5", "TRUE", "false"]
CELLS += ["2024-02-29", "2023-02-29", "0000-01-01", "abcd"]
TEXTS = [
    "plain",
    " padded ",
    "0042",
    'a "b", c',
    "back\\slash",
    "x\ny",
    "x\r\ny",
    "x\r",
]
TEXTS += ["#1", "É😀", "\\", '"', "", None]
STAGINGS = [f"Account-{record_type}-Staging" for record_type in (9000, 9004, 9005)]
DATASETS = [
    *STAGINGS,
    "9000-transpose",
    "9005-transpose",
    "9019-transpose",
    "output-extract",
]
NAMESPACES = [f"team {number}" for number in range(38)] + ["é/=%", "Team 1"]

# Timestamps derived from this span the daylight saving time gap in central Europe.
START = datetime(2025, 3, 30, 1, 45)


def _sample_fraction(rng: Random, items: list, fraction: float = 0.8) -> list:
    return [item for item in items if rng.random() < fraction]


def _random_timestamp(rng: Random, **offsets: list[int]) -> datetime:
    return START + timedelta(
        **{unit: rng.choice(choices) for unit, choices in offsets.items()}
    )


def _with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    return rows + _sample_fraction(rng, rows, 0.15)


def _render_csv(rng: Random, rows: list[list]) -> str | None:
    if rng.random() < 0.04:
        return rng.choice([None, "", "\ufeff", "\r\n\n"])
    line_ending = rng.choice(["\n", "\r\n"])
    buffer = io.StringIO()
    writer = csv.writer(
        buffer,
        lineterminator=line_ending,
        quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
    )
    for row in rows:
        buffer.write(line_ending * (rng.random() < 0.1))
        writer.writerow(row)
    return rng.choice(["", "\ufeff"]) + buffer.getvalue().removesuffix(
        rng.choice(["", line_ending])
    )


def _maybe_make_ragged(rng: Random, row: list, probability: float) -> list:
    return (
        rng.choice([row[: rng.randint(1, len(row))], [*row, "surplus"]])
        if rng.random() < probability
        else row
    )


def _generate_spec_rows(rng: Random) -> list[dict]:
    rows = [
        {
            "namespace": namespace,
            "dataset": dataset,
            "ordinal": ordinal,
            "column_name": rng.choice(NAMES),
            "data_type": rng.choice(TYPES),
            "rec_type": rng.choice([9000, 9000, 9004, 9005, 9005, 9019, 42, None]),
            "mapping": rng.choice(MAPPINGS),
            "join_condition": rng.choice(CONDITIONS),
            "details": rng.choice(DETAILS),
        }
        for namespace in NAMESPACES
        for dataset in _sample_fraction(rng, DATASETS, 0.7)
        for ordinal in range(1, rng.choice([2, 3, 14, 22]))
    ]
    return _with_duplicates(rng, rows)


def _generate_long_spec(rng: Random) -> list[list]:
    record_types = ["9000", " 9000 ", "09000", "9004", "9005", "42"] * 30 + [
        "",
        "9000.0",
        "\t9000",
        "0000009000",
    ]
    choices = {
        "Data Type": TYPES,
        "Rec_type": record_types,
        "Mapping": MAPPINGS,
        "Join Condition": CONDITIONS,
    }
    choices |= {
        "Details": DETAILS,
        "Column Name": NAMES,
        "Column_name": NAMES,
        "column name": NAMES,
        "": NAMES,
    }
    header = _sample_fraction(rng, list(choices), 0.85) + _sample_fraction(
        rng, list(choices), 0.1
    )
    rng.shuffle(header)
    rows = [
        [rng.choice(choices[column]) for column in header]
        for _ in range(rng.choice([0, 1, 8, 12]))
    ]
    return [header, *(_maybe_make_ragged(rng, row, 0.03) for row in rows)]


def _generate_wide_spec(rng: Random, dataset: str) -> list[list]:
    n_columns = rng.randint(1, 14)
    record_types = [
        "9000",
        "9000",
        " 9000 ",
        "9005",
        "9019",
        "0042",
        "09000",
        "９０００",
        "",
    ]
    value_pools = (
        [record_types, TYPES, TYPES] if dataset == "output-extract" else [TYPES, TYPES]
    )
    rows = [
        _maybe_make_ragged(rng, rng.choices(pool, k=n_columns), 0.3)
        for pool in value_pools
    ]
    return [rng.choices(NAMES, k=n_columns), *rows[: rng.choice([0, 1, 2, 2, 3])]]


def _generate_spec_files(rng: Random) -> Iterator[dict]:
    ids = count()
    for layout, namespace in product(["long", "wide"], NAMESPACES):
        for dataset in _sample_fraction(rng, DATASETS, 0.7):
            body = _render_csv(
                rng,
                (
                    _generate_long_spec(rng)
                    if layout == "long"
                    else _generate_wide_spec(rng, dataset)
                ),
            )
            yield dict(
                file_id=next(ids),
                namespace=f"{layout} {namespace}",
                dataset=dataset,
                layout=layout,
                body=body,
            )


def _generate_data_files(rng: Random) -> Iterator[dict]:
    ids = count()
    value_pools = [
        CELLS,
        CELLS,
        TEXTS,
        ["1", "+2", "11"],
        ["1", "9" * 19],
        ["true", "False"],
        ["", "3"],
        [""],
    ]
    for namespace in NAMESPACES:
        for dataset in _sample_fraction(rng, [*STAGINGS, "output-extract"]):
            column_pools = rng.choices(value_pools, k=rng.choice([1, 2, 10, 16]))
            rows = [
                [rng.choice(pool) for pool in column_pools]
                for _ in range(rng.choice([0, 1, 4, 9]))
            ]
            body = _render_csv(
                rng,
                [
                    rng.choices(NAMES, k=len(column_pools)),
                    *(_maybe_make_ragged(rng, r, 0.1) for r in rows),
                ],
            )
            yield dict(
                file_id=next(ids), namespace=namespace, dataset=dataset, body=body
            )


def _maybe_corrupt(rng: Random, text: str) -> str | None:
    malformed = [
        None,
        "",
        "null",
        "7",
        f"[{text}]",
        text[:-1],
        text[: len(text) // 2],
        f"{text}x",
        f"{text},{text}",
    ]
    malformed += [text.replace('"', "'"), f"{text}]", text[:-1] + ",}"]
    return (
        rng.choice(malformed)
        if rng.random() < 0.2
        else rng.choice([text, f"\n {text}\t"])
    )


def _generate_schema_docs(rng: Random) -> Iterator[dict]:
    def generate_columns() -> list | None:
        columns = [
            {"name": rng.choice(NAMES), "type": rng.choice(TYPES), "extra": [1]}
            for _ in range(4)
        ]
        return rng.choice([None, [], columns, [*columns, {}, None, {"name": "only"}]])

    for doc_id, (namespace, slot) in enumerate(
        _sample_fraction(rng, list(product(NAMESPACES, [1, 2, 3])))
    ):
        keys = rng.choices(
            ["r1", "R1", "r.2", "ä 3", 'q"4', "", "output-extract"], k=rng.randint(0, 5)
        )
        values = [
            (
                generate_columns()
                if slot == 3
                else rng.choice([{"columns": generate_columns()}] * 4 + [{}, None])
            )
            for _ in keys
        ]
        quoted_keys = [json.dumps(key, ensure_ascii=rng.random() < 0.5) for key in keys]
        members = ",".join(
            f"{key}: {json.dumps(value)}" for key, value in zip(quoted_keys, values)
        )
        yield dict(
            doc_id=doc_id,
            namespace=namespace,
            slot=slot,
            body=_maybe_corrupt(rng, "{" + members + "}"),
        )


def _generate_event(rng: Random, event_id: str) -> dict:
    """Generate a lineage event whose inputs usually come just before its outputs in a global dataset ordering."""
    base_index = rng.randrange(160)

    def maybe_null(value: object) -> object:
        return None if rng.random() < 0.04 else value

    def generate_dataset_ref(offset: int) -> dict:
        namespace_index, name_index = divmod(base_index + offset, 4)
        return {
            "namespace": maybe_null(f"n{namespace_index}"),
            "name": maybe_null(["", "É", "mid", "output-extract"][name_index]),
        }

    def choose_upstream_offset() -> int:
        return rng.choice([-1] * 24 + [-2] * 8 + [0, 1])

    def choose_field_name() -> str | None:
        return maybe_null(rng.choice(["a", "b", ""]))

    def generate_list(make_item, max_length: int) -> list | None:
        return maybe_null(
            [maybe_null(make_item()) for _ in range(rng.randint(0, max_length))]
        )

    def generate_lineage_entry() -> dict:
        return {
            "field": choose_field_name(),
            "input_fields": generate_list(
                lambda: {
                    **generate_dataset_ref(choose_upstream_offset()),
                    "field": choose_field_name(),
                },
                2,
            ),
            "transformation_type": rng.choice(
                ["IDENTITY"] * 4 + ["COMPOSITE_KEY", "identity", None]
            ),
            "transformation_description": rng.choice(TEXTS),
        }

    def generate_column() -> dict:
        description = rng.choice(
            [None, None, "", "No description available", f"about {base_index}", " "]
        )
        return {
            "name": choose_field_name(),
            "type": rng.choice([*TYPES, "INT", "unknown (x)"]),
            "description": description,
        }

    def generate_dataset(offset: int) -> dict:
        return {
            **generate_dataset_ref(offset),
            "fields": generate_list(generate_column, 4),
            "column_lineage": generate_list(generate_lineage_entry, 3),
        }

    return {
        "event_id": event_id,
        "event_type": rng.choice(["COMPLETE"] * 12 + ["START", "complete", "", None]),
        "event_time": _random_timestamp(
            rng, minutes=[0, 20, 21, 30, 200], microseconds=[0, 50]
        ),
        "producer": rng.choice(TEXTS),
        "job_namespace": rng.choice(["jobs"] * 9 + [""]),
        "job_name": rng.choice(["load", "Load", "éxport"]),
        "run_id": maybe_null("run"),
        "inputs": generate_list(lambda: generate_dataset(choose_upstream_offset()), 3),
        "outputs": generate_list(
            lambda: generate_dataset(rng.choice([0] * 9 + [1])), 2
        ),
    }


def _generate_event_document(rng: Random) -> dict:
    document = build_event_document(
        _generate_event(rng, rng.choice(["", *map(str, range(40))]))
    )
    timestamps = [
        "2025-03-30T02:30:00Z",
        "2025-03-30T02:30:00.5Z",
        "2025-02-30T00:00:00Z",
        "2025-03-30T24:00:00Z",
    ]
    timestamps += [
        "2025-03-30T02:30:00.1234567Z",
        "2025-03-30 02:30:00Z",
        "2025-03-30T02:30:00",
        "2025-03-30T02:30:60Z",
    ]
    document["eventTime"] = rng.choice([document["eventTime"]] * 12 + timestamps)
    return dict(_sample_fraction(rng, list(document.items()), 0.96))


def _generate_event_bundles(rng: Random) -> Iterator[dict]:
    for bundle_id in range(50):
        labels = _sample_fraction(rng, ["a", "B", "é", "", "z.z"])
        bundle = {
            label: rng.choice([_generate_event_document(rng)] * 20 + [None, 5, []])
            for label in labels
        }
        body = _maybe_corrupt(rng, json.dumps(bundle, indent=rng.choice([None, 2])))
        yield dict(
            bundle_id=bundle_id,
            saved_at=START + timedelta(days=rng.randrange(3)),
            body=body,
        )


def _generate_landing_configs(rng: Random) -> Iterator[dict]:
    conventions = [
        {"name": "One", "pattern": r"One_(\d{4})_(\d{8})\.txt"},
        {"name": "Any", "pattern": r"[A-Za-z]+_(\d{4})_(\d{8})\.(?:txt|txt\.gz)"},
        {"name": "For", "pattern": r"Re_(\d{4})_(\d{8})_\d{8}"},
        {"name": "On", "pattern": r"Re_(\d{4})_\d{8}_(\d{8})"},
    ]
    prefixes = [
        "in/",
        "in/",
        "in/deep/",
        "in",
        "a+b. c/",
        "é😀/",
        "",
        "unused/",
        "in/One",
    ]
    for feed_id, (bucket, prefix) in enumerate(
        product(["busy", "quiet", "rare", "none"], prefixes)
    ):
        feed_conventions = rng.sample(conventions, rng.choice([0, 2, 4, 4]))
        file_count = rng.randrange(4)
        yield dict(
            feed_id=feed_id,
            bucket=bucket,
            prefix=prefix,
            file_count=file_count,
            naming_conventions=feed_conventions,
        )


def _generate_landed_files(rng: Random) -> list[dict]:
    days = ["20250330"] * 4 + [
        "20250301",
        "20250315",
        "20250331",
        "20250401",
        "20250229",
        "20250300",
        "00000101",
    ]

    def generate_notice(notice_id: int) -> dict:
        day, other_day = rng.choices(days, k=2)
        file_names = [
            f"One_9000_{day}.txt",
            f"Two_9004_{day}.txt.gz",
            f"Re_9005_{day}_{other_day}",
        ] * 4
        file_names += [
            f"One_9000_{day}.txt\n",
            f"One_９０００_{day}.txt",
            f"One_9000_{day}.TXT",
            "old/",
            "",
            "100%s",
        ]
        return {
            "notice_id": notice_id,
            "bucket": rng.choices(["busy", "quiet", "rare", "other"], [80, 12, 2, 6])[
                0
            ],
            "file_key": rng.choice(
                ["in/", "in/in/", "in/deep/", "in", "a+b. c/", "é😀/", ""]
            )
            + rng.choice(file_names),
            "size_bytes": rng.choice([None, 0, 5, 9]),
            "landed_at": _random_timestamp(
                rng, hours=[-50, 0, 1, 30], microseconds=[0, 7]
            ),
        }

    return _with_duplicates(
        rng, [generate_notice(notice_id) for notice_id in range(400)]
    )


def _generate_metric_samples(rng: Random) -> list[dict]:
    counters = [
        "MessagesInPerSec",
        "BytesInPerSec",
        "BytesOutPerSec",
        "TotalProduceRequestsPerSec",
        None,
    ]
    metric_name_pairs = [
        ("kafka_server_BrokerTopicMetrics_Count", name) for name in counters
    ]
    metric_name_pairs += [
        ("up", None),
        ("up", ""),
        ("kafka_server_ReplicaManager_Value", "OfflineReplicaCount"),
    ]
    metric_name_pairs += [("kafka_server_brokertopicmetrics_messagesin_total", None)]
    metric_name_pairs += [("kafka_controller_", ""), ("x_kafka_controller_y", "")]
    time_offsets = [
        timedelta(),
        timedelta(),
        timedelta(microseconds=1),
        timedelta(seconds=30),
        timedelta(microseconds=-1),
    ]
    delays = [timedelta(seconds=1)] * 5 + [
        timedelta(minutes=10),
        timedelta(minutes=10, microseconds=1),
    ]

    def generate_sample(sample_id: int) -> dict:
        metric, name = rng.choice(metric_name_pairs)
        ts = (
            START
            + timedelta(minutes=rng.choice([*range(5, 25), *range(70, 80), 300]))
            + rng.choice(time_offsets)
        )
        return {
            "sample_id": sample_id,
            "ts": ts,
            "received_at": ts + rng.choice([*delays, timedelta(microseconds=-1500)]),
            "metric": metric,
            "cluster": rng.choice(["one", "", None]),
            "instance": rng.choice(["b1", "b2"]),
            "job": rng.choice(["kafka-brokers-jmx"] * 5 + ["node"]),
            "name": name,
            "topic": rng.choice(["ledger-postings", "ledger-postings", "É", "", None]),
            "value": rng.choice(
                [0.0, 0.0, -0.0, 1.0, 1.0, 2.5, 40.0, None, float("nan"), float("-inf")]
            ),
        }

    return _with_duplicates(
        rng, [generate_sample(sample_id) for sample_id in range(-1000, 3000)]
    )


def _generate_topic_messages(rng: Random) -> list[dict]:
    def generate_sample() -> dict:
        label_values = ["x", "É", "", None, 5, {"a": "b"}]
        labels = {
            label: rng.choice(label_values)
            for label in _sample_fraction(rng, ["job", "topic"])
        }
        members = {
            "metric": rng.choice(["up"] * 9 + ["", 5, None, ["up"]]),
            "labels": rng.choice([labels] * 6 + [None, "text", [labels]]),
            "ts": rng.choice(
                [1743301801500] * 9
                + [0, 4102444800000, 4102444800001, -1, 1.0, "1", True, 10**20]
            ),
            "value": rng.choice(
                [1, -2.5, 1e300, 10**25] * 3 + ["1", "NaN", None, False, float("nan")]
            ),
        }
        return dict(_sample_fraction(rng, list(members.items()), 0.95))

    payload_factories = {
        "ledger-postings": lambda: rng.choice(TEXTS),
        "Ledger-postings": lambda: "other",
        "broker-samples": lambda: _maybe_corrupt(rng, json.dumps(generate_sample())),
        "lineage-events": lambda: _maybe_corrupt(
            rng, json.dumps(_generate_event_document(Random(rng.randrange(90))))
        ),
    }
    rows = [
        {
            "topic": topic,
            "partition_no": partition_no,
            "offset_no": offset_no,
            "sent_at": START + timedelta(minutes=rng.randrange(600)),
            "msg_key": rng.choice(TEXTS),
            "payload": payload_factories[topic](),
        }
        for topic, partition_no, offset_no in _sample_fraction(
            rng, list(product(payload_factories, range(2), range(5, 150)))
        )
    ]
    return _with_duplicates(rng, rows)


def _generate_account(rng: Random) -> dict:
    return {
        "acct_no": rng.choice([None, 1, 1, 1, *range(25)]),
        "branch": rng.choice(["01", "01", "1", "", None]),
        "holder": rng.choice(TEXTS),
        "product": rng.choice(["SAV", "sav", None]),
        "status": rng.choice(["OPEN", "OPEN ", ""]),
        "value": rng.choice(
            [
                None,
                *map(
                    Decimal, ["10.00", "10.01", "-0.05", "0.00", "9999999999999999.99"]
                ),
            ]
        ),
    }


def _generate_account_records(rng: Random) -> list[dict]:
    def generate_record(record_id: int) -> dict:
        day = rng.choice([None, 1, 2, 3, 4, 5])
        return {
            "record_id": record_id,
            "file_date": day and date(2025, 3, day),
            "rec_type": rng.choice(
                [9000, 9000, 9005, 9019, 9099] + [9004] * (day != 3)
            ),
            **_generate_account(rng),
            **{
                name: rng.choice(TEXTS)
                for name in ["opened", "city", "postcode", "setting"]
            },
            "code": rng.choice(
                [
                    "TIER",
                    "LANG",
                    "STMT",
                    "SWEEP",
                    "FEE",
                    "INTEREST",
                    "HOLD",
                    "LIMIT",
                    "fee",
                    None,
                ]
            ),
        }

    return _with_duplicates(
        rng, [generate_record(record_id) for record_id in range(1200)]
    )


def write_edge_case_tables(output_dir: Path, seed: int) -> str:
    rng = Random(seed)
    tables = {
        "spec_rows": _generate_spec_rows(rng),
        "spec_files": _generate_spec_files(rng),
        "data_files": _generate_data_files(rng),
        "schema_docs": _generate_schema_docs(rng),
        "lineage_events": _with_duplicates(
            rng, [_generate_event(rng, f"e{number}") for number in range(450)]
        ),
        "event_bundles": _generate_event_bundles(rng),
        "landing_configs": _generate_landing_configs(rng),
        "landed_files": _generate_landed_files(rng),
        "metric_samples": _generate_metric_samples(rng),
        "topic_messages": _generate_topic_messages(rng),
        "account_records": _generate_account_records(rng),
        "delivered_extract": [
            {"row_id": row_id, **_generate_account(rng), "segment": rng.choice(TEXTS)}
            for row_id in range(120)
        ],
    }
    for name, rows in tables.items():
        rows = list(rows)
        rng.shuffle(rows)
        write_rows(output_dir / f"{name}.parquet", name, rows)
    return str(output_dir)
