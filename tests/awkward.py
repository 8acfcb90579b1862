"""Seeded edge-case data for a fleet of databases. All data is synthetic, including the malformed JSON and CSV.

Values are drawn from small pools so that name collisions, foreign key cycles and dangling references are common.
"""

from __future__ import annotations

import itertools
import random
from collections import defaultdict
from datetime import datetime, timedelta

from tests import builders as build

SCHEMA_NAMES = [
    "master",
    "Master",
    "reference",
    "transactional",
    "DBO",
    "cdc",
    "a",
    "a.b",
    " master",
]
NAMES = [
    "c",
    "C",
    "b.c",
    "x].[y",
    'say "hi"',
    '"',
    "back\\slash\\",
    "up/down",
    "one, two|three",
    " case ",
    "Case_Id",
    "Übertrag",
    "ÜBERTRAG",
    "倉庫🙂",
    "} {",
    "<Primary Key>",
]
PROPERTY_VALUES = [
    None,
    "",
    "plain",
    "PLAIN",
    'a/b "c" }]}',
    "\\u001F \x1f\x0b\x00\\\x1a",
    "two\r\nlines\t🙂",
    "null",
]
SIZED_TYPES = [
    "int",
    "varchar(9)",
    "VARCHAR(10)",
    "varchar(MAX)",
    "decimal(9,2)",
    "decimal(9,3)",
    None,
]

# The first timestamp does not exist in New York because it falls in the daylight saving time gap.
TIMESTAMPS = [
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 12, 31, 23, 59, 59, 999999),
    datetime(2025, 1, 1),
    datetime(2025, 6, 1, 8, 0, 0, 120000),
    datetime(2025, 6, 1, 8, 0, 0, 400),
    datetime(2026, 1, 1),
]

DUMPS_WITHOUT_PAYLOAD = [
    [None, " \t\r"],
    ["Login failed."],
    ["}]}", '{"SCHEMA_NAME":{"FullTableName":'],
]

MALFORMED_JSON = [
    '{"schema_name":"s","table_name":"cut","Columns":[{"column_name":"',
    '{"schema_name":"s","Columns":[{"column_name":"a"} {"column_name":"b"}]}',
    '{"schema_name":"s"} stray {"FullTableName":"t"}',
    '{"FullTableName":"t"}}',
    "{'schema_name':'s'}",
    '{"schema_name":"s" "FullTableName":"t"}',
    '"text"',
    "null",
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table, duplicating about 10% of them."""
    generator = _EdgeCaseGenerator(random.Random(seed))
    generators_by_format = {
        "catalog": generator.catalog,
        "snapshot": generator.snapshots,
        "dump": generator.dumps,
        "log": generator.logs,
    }
    id_counter = itertools.count(-3)
    for delivery_format, generate_rows in generators_by_format.items():
        database_ids = list(itertools.islice(id_counter, 8))
        for database_id in database_ids:
            generate_rows(
                generator.register(database_id, delivery_format, database_ids)
            )
    for name, rows in generator.rows.items():
        if name != "db_versions":
            rows += generator.random.sample(rows, len(rows) // 10)
        generator.random.shuffle(rows)
    return {**generator.rows, "sys_types": list(build.TYPES)}


class _EdgeCaseGenerator:
    def __init__(self, source: random.Random):
        self.random = source
        self.pick = source.choice
        self.rows = defaultdict(list)
        self.write_ids = itertools.count(-20)

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def register(
        self, database_id: int, delivery_format: str, peer_ids: list[int]
    ) -> list[dict]:
        version_numbers = sorted(
            self.random.sample(range(-2, 12), self.pick([1, 4, 5, 6]))
        )
        versions = [
            build.version(version_no, database_id) for version_no in version_numbers
        ]
        for version in versions:
            if self.chance(0.9):
                metadata = {
                    "server_name": self.pick(["east", "EAST", None]),
                    "database_name": "shop",
                    "baseline_id": self.pick([*peer_ids, None, 999]),
                    "delivered_as": delivery_format,
                    "extracted_at": self.pick(TIMESTAMPS),
                }
                self.rows["db_versions"].append(version | metadata)
        return versions

    def drifting(self, versions: list[dict], keys, make_value):
        """Yield each version with its values by key, randomly regenerating or omitting some to simulate drift."""
        values = {key: make_value(key) for key in keys}
        for version in versions:
            values = {
                key: make_value(key) if self.chance(0.15) else previous
                for key, previous in values.items()
            }
            yield version, {
                key: value for key, value in values.items() if self.chance(0.9)
            }

    def catalog(self, versions: list[dict]) -> None:
        object_ids = self.random.sample(range(-5, 60), 16)
        column_keys = list(itertools.product(object_ids, [1, 2, 3, 5, 8, 10]))
        index_keys = list(itertools.product(object_ids, [1, 2]))
        property_keys = list(
            itertools.product(object_ids[:6], [0, 1, 2], ["Note", "note", "a/b"])
        )
        table_specs = {
            "sys_tables": (object_ids, self.table),
            "sys_columns": (column_keys, self.column),
            "sys_indexes": (index_keys, self.index),
            "sys_index_columns": (
                [(*index_key, n) for index_key in index_keys for n in range(2)],
                self.index_column,
            ),
            "sys_foreign_keys": (range(14), self.constraint),
            "sys_foreign_key_columns": (
                range(self.pick([0, 12, 30, 45])),
                lambda n: self.key(n, object_ids),
            ),
            "sys_extended_properties": (property_keys, self.note),
        }
        for name, (keys, make_row) in table_specs.items():
            for version, rows_by_key in self.drifting(versions, keys, make_row):
                if self.chance(0.95):
                    self.rows[name] += [version | row for row in rows_by_key.values()]

    def table(self, object_id: int) -> dict:
        type_code = self.pick(["U ", "U ", "u ", "V ", "1 ", "IT", " U"])
        dates = {
            "create_date": self.pick(TIMESTAMPS),
            "modify_date": self.pick(TIMESTAMPS),
        }
        return build.table(
            {},
            object_id,
            self.pick(NAMES),
            self.pick(SCHEMA_NAMES),
            type_code=type_code,
            **dates,
        )

    def column(self, key: tuple[int, int]) -> dict:
        column_type = self.pick(
            [*build.TYPES * 3, {"user_type_id": 9001, "system_type_id": 9002}]
        )
        sizes = {"max_length": self.pick([-1, 0, 100]), "num_scale": self.pick([0, 2])}
        nullable = self.pick([True, False, None])
        return build.column(
            {},
            *key,
            self.pick(NAMES[:11]),
            is_nullable=nullable,
            **sizes,
            **column_type,
        )

    def index(self, key: tuple[int, int]) -> dict:
        is_primary_key = self.pick([True, False, False, None])
        return {
            "object_id": key[0],
            "index_id": key[1],
            "is_primary_key": is_primary_key,
            "is_unique": True,
        }

    def index_column(self, key: tuple[int, int, int]) -> dict:
        return {
            "object_id": key[0],
            "index_id": key[1],
            "column_id": self.pick([1, 2, 3]),
        }

    def constraint(self, constraint_id: int) -> dict:
        return {
            "constraint_object_id": constraint_id,
            "foreign_key_name": self.pick(NAMES),
        }

    def key(self, row_index: int, object_ids: list[int]) -> dict:
        column_ids = {
            "parent_column_id": 1 + row_index % 2,
            "referenced_column_id": self.pick([1, 2, 4]),
        }
        return build.foreign_key(
            {},
            row_index // 2,
            self.pick(object_ids),
            self.pick(object_ids),
            **column_ids,
        )

    def note(self, key: tuple[int, int, str]) -> dict:
        owner_ids = {"major_id": key[0], "minor_id": key[1]}
        return owner_ids | {
            "property_name": key[2],
            "property_value": self.pick(PROPERTY_VALUES),
        }

    def record(self, schema: str, table: str) -> dict | None:
        sized_type = self.pick(SIZED_TYPES)
        properties = [
            {
                "property_name": self.pick(["a", "A", "b"]),
                "property_value": self.pick(PROPERTY_VALUES),
            }
            for _ in range(self.pick([0, 1, 1, 3]))
        ]
        fields = {
            "column_order": self.pick([1, 1, 2, None]),
            "data_type": sized_type and sized_type.split("(")[0],
            "data_type_with_size": sized_type,
            "is_nullable": self.pick(["YES", "yes", "NO", None]),
            "is_unique": self.pick(["YES", "NO", "no", None]),
            "referenced_schema_name": self.pick(
                ["a", "A", "a.b", "<Primary Key>", None]
            ),
            "referenced_table_name": self.pick([*NAMES[:5], "<Primary Key>", None]),
            "extended_properties": self.pick([properties, None]),
            "table_created_timestamp": self.pick([*TIMESTAMPS, None]),
            "sha256_hash": self.pick(["Ab/=", "aB/=", "Cd+=", "", None]),
        }
        if self.chance(0.1):
            fields["full_field_name"] = self.pick([None, "shapeless", "[a].[c].[c]"])
        return (
            None
            if self.chance(0.03)
            else build.record(table, self.pick(NAMES[:7]), schema, **fields)
        )

    def table_histories(self, versions: list[dict]):
        """Yield (version, schema, table name, column list) tuples for a few tables across versions."""
        for schema, name in itertools.product(
            ["a", "a.b"], self.random.sample(NAMES[:7], 4)
        ):
            for version, records in self.drifting(
                versions, [(schema, name, n) for n in range(6)], self.slot
            ):
                if self.chance(0.9):
                    table_name = self.pick(NAMES) if self.chance(0.15) else name
                    yield version, schema, table_name, self.pick(
                        [*[list(records.values())] * 10, [], None]
                    )

    def slot(self, key: tuple[str, str, int]) -> dict | None:
        return self.record(*key[:2])

    def snapshots(self, versions: list[dict]) -> None:
        for version, schema, name, records in self.table_histories(versions):
            metadata = {
                "hierarchy": self.pick([1, 1, 1, 1, 2, None]),
                "section_level": self.pick([1, 2, 3, 999, None]),
                "written_at": self.pick(TIMESTAMPS),
            }
            document = build.document(
                version, next(self.write_ids), name, records, schema, **metadata
            )
            self.rows["snapshot_docs"].append(document)

    def dumps(self, versions: list[dict]) -> None:
        json_objects = defaultdict(list)
        for version, schema, name, records in self.table_histories(versions):
            schema, name = self.pick(
                [*[(schema, name)] * 12, (schema, ""), (schema, None), (None, name)]
            )
            nested_members = (
                {"extra": [[{"deep": {"deeper": {}}}], [{}]]}
                if self.chance(0.1)
                else {}
            )
            json_objects[version["version_no"], "schema"].append(
                build.schema_object(name, records, schema, **nested_members)
            )
            if self.chance(0.9):
                hierarchy_json = build.hierarchy_object(
                    name and name.upper(), self.pick([1, 1, 2, None]), schema
                )
                json_objects[version["version_no"], "hierarchy"].append(hierarchy_json)
        for version, dump_kind in itertools.product(
            versions, ["schema", "hierarchy", "notes"]
        ):
            if self.chance(0.95):
                age = self.pick(
                    [
                        timedelta(0),
                        timedelta(hours=24),
                        timedelta(hours=24, microseconds=1),
                    ]
                )
                texts = self.dump_texts(json_objects[version["version_no"], dump_kind])
                received_at = TIMESTAMPS[0] - age
                self.rows["dump_lines"] += build.lines(
                    version, texts, dump_kind=dump_kind, received_at=received_at
                )

    def dump_texts(self, json_objects: list[str]) -> list[str | None]:
        if self.chance(0.08):
            return self.pick(DUMPS_WITHOUT_PAYLOAD)
        payload = []
        for batch in itertools.batched(json_objects, self.pick([1, 2, 3])):
            text = self.pick([",", " ", "", "],\t[", ",,"]).join(batch)
            payload += [
                self.pick(["", "", "[", " {} "])
                + text
                + self.pick(["", "", "", "\r", "]"])
            ]
            payload += self.pick([[], [], [], [None], [" ,"]])
        if self.chance(0.12):
            payload.insert(
                self.random.randint(0, len(payload)), self.pick(MALFORMED_JSON)
            )
        return [
            *self.pick([[], ["table_metadata", "-----"]]),
            *payload,
            *self.pick([[], ["", "(3 rows)"]]),
        ]

    def logs(self, versions: list[dict]) -> None:
        for version in versions:
            texts = [self.log_text() for _ in range(self.pick([0, 25, 40]))]
            self.rows["log_lines"] += build.lines(
                version, [build.LOG_HEADER, *texts, *texts[:2]]
            )

    def log_text(self) -> str | None:
        field_name = f"[{self.pick(['a', 'A', 'a.b', ''])}].[{self.pick(NAMES[:9])}].[{self.pick(NAMES)}]"
        changed_column_values = [
            None,
            "",
            "[Hierarchy]",
            "[SHA256Hash]",
            "[SHA256Hash], [a], [a]",
            "[a],[Hierarchy],",
        ]
        timestamps = [
            *[timestamp.isoformat() for timestamp in TIMESTAMPS],
            None,
            "",
            "2024-02-30T00:00:00",
            "soon",
        ]
        text = build.log_line(
            self.pick([*[field_name] * 20, "[a].[b]", "a.b.c"]),
            self.pick(
                ["Added", "Deleted", "Changed", "Unchanged"] * 5 + ["added", None]
            ),
            FileName=self.pick([*NAMES, "", "#", "two\nlines"]),
            ChangedColumns=self.pick(changed_column_values),
            TableHierarchy=self.pick([1, 2, 3, -2147483648, None, "high", 10**12]),
            MetadataExtractedOn=self.pick(timestamps),
        )
        truncated = text[: self.random.randrange(len(text))]
        malformed_lines = [
            truncated,
            text + ",",
            text + " ",
            text.replace('"', ""),
            build.LOG_HEADER,
            "",
            None,
        ]
        return (
            self.pick(malformed_lines)
            if self.chance(0.2)
            else text + self.pick(["", "\r"])
        )
