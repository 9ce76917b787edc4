"""Builders for small input tables. All systems, results and survey answers are synthetic."""

import csv
import io
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from aquatally.operators.lab_files import STANDARD_HEADERS
from aquatally.sources.schemas import RESULT_COLUMNS, TABLE_SCHEMAS
from aquatally.sources.tables import table_path
from aquatally.vocabulary import COMMON_CONTAMINANTS, RARE_CONTAMINANTS, SOURCE_CODES

DEFAULT_RECEIVED_AT = datetime(2024, 2, 1, 12)
NAN, INFINITY = float("nan"), float("inf")
PANEL = COMMON_CONTAMINANTS + RARE_CONTAMINANTS

# Strings that are easily corrupted in delimited files, or missorted unless ordered by code point.
EDGE_CASE_TEXTS = (
    "007",
    " padded ",
    'say "hi", twice',
    '"',
    "two\nlines",
    "two\r\nlines",
    "tab\there",
    "back\\slash\\",
    "#comment",
    "µg/L",
    "Ａ",
    "\U0001f4a7",
)


def write_rows(path: Path | str, table_name: str, rows: list[dict]) -> None:
    """Write input table rows to a single Parquet file; ``seq`` defaults to the row index."""
    records = [
        {"seq": index, "received_at": DEFAULT_RECEIVED_AT, **row}
        for index, row in enumerate(rows)
    ]
    pq.write_table(
        pa.Table.from_pylist(records, to_arrow_schema(TABLE_SCHEMAS[table_name])), path
    )


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables to ``folder``; omitted tables are written empty."""
    for name in TABLE_SCHEMAS:
        write_rows(table_path(str(folder), name), name, tables.get(name, []))
    return str(folder)


def reading(
    pwsid: str | None, contaminant: str | None, value: float | None = None, **overrides
) -> dict:
    """Build a reading row: a detection of ``value``, or a non-detect if ``value`` is None."""
    return {
        "pwsid": pwsid,
        "facility_id": "001",
        "sample_id": f"{pwsid}-1",
        "collection_date": "2024-01-15",
        "contaminant": contaminant,
        "mrl": 4.0,
        "units": "ug/L",
        "analytical_results_sign": "<" if value is None else "=",
        "analytical_result_value": value,
        "state": "NY",
        **overrides,
    }


def make_service_zips(pwsid: str, *zipcodes: str | None) -> list[dict]:
    return [{"pwsid": pwsid, "zipcode": zipcode} for zipcode in zipcodes]


def answer(pwsid: str, question: str, response: str | None, **overrides) -> dict:
    return {
        "pwsid": pwsid,
        "additional_data_element": question,
        "response": response,
        **overrides,
    }


def registered(
    pwsid: str,
    population: str | None,
    source: str | None = "GW",
    connections: str | None = "1",
) -> dict:
    return {
        "pwsid": pwsid,
        "population_served_count": population,
        "gw_sw_code": source,
        "service_connections_count": connections,
    }


def revision(revision_id: int, kind: str, day_offset: int | None, result: dict) -> dict:
    revised_at = (
        None if day_offset is None else DEFAULT_RECEIVED_AT + timedelta(days=day_offset)
    )
    return {
        "revision_id": revision_id,
        "revision_kind": kind,
        "revised_at": revised_at,
        **result,
    }


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate all tables from small value pools to force nulls, sentinels, ties and duplicates."""
    rng = _RandomDataGenerator(seed)
    systems = [f"S{index:02}" for index in range(48)] + [
        "s01",
        "S01 ",
        *EDGE_CASE_TEXTS,
    ]
    readings = [row for pwsid in systems[8:] for row in rng.readings_of(pwsid)]
    readings += [dict(row) for row in rng.sample(readings, 60)]
    rng.shuffle(readings)
    for row, seq in zip(readings, rng.sample(range(-5_000, 5_000), len(readings))):
        row.update(seq=seq, received_at=rng.moment())
    screening_levels = (None, NAN, 0.0, -1.0, 2.137, 4.713, 4.713)
    return {
        "readings": readings,
        "service_zips": [rng.service_zip(systems) for _ in range(150)],
        "survey_answers": [rng.answer(rng.choice(readings)) for _ in range(350)],
        "water_systems": [rng.registry_entry(systems) for _ in range(170)],
        "registry_filings": [rng.filing(systems) for _ in range(350)],
        "reading_revisions": 2
        * [rng.revision(index, readings) for index in range(150)],
        "lab_files": rng.lab_files(readings),
        "contaminants": [
            {
                "contaminant": name,
                "lab_method": f"M{index % 3}",
                "screening_level": rng.choice(screening_levels),
            }
            for index, name in enumerate(PANEL)
        ],
    }


class _RandomDataGenerator(random.Random):
    STATES = (
        "NY",
        "NY",
        "NY",
        "CT",
        "ny",
        "ALL",
        "PR",
        "01",
        "01",
        "09",
        "٣",
        "1\n",
        None,
    )
    DATES = (
        *(
            "2023-01-01",
            "1/1/2023",
            "2023-03-31",
            "4/1/2023",
            "12/31/2023",
            "2024-01-15",
        ),
        *("2024-02-29", "02/03/2024", "2024-04-01", "2099-12-31", "1900-01-01"),
    )
    BAD_DATES = (
        "2023-02-29",
        "2023-1-5",
        " 2023-01-01",
        "2023-01-01\n",
        "1899-12-31",
        "13/1/2023",
    )
    NUMBERS = (
        "100",
        "100",
        "3300",
        "1e4",
        " 10001 ",
        "62.5",
        "+.5",
        "7.",
        "0",
        "-0",
        "-1",
    )
    BAD_NUMBERS = ("1,200", "1_000", "12d", "inf", "1e999", "\t5", "0x10", "٥")

    def spoil(self, value, *alternatives, chance: float = 0.08):
        """Return ``value`` or, with probability ``chance``, an alternative or a missing value."""
        missing_values = (
            (None, "", "NA")
            if isinstance(value, str | None)
            else (None, NAN, -INFINITY)
        )
        return (
            self.choice(alternatives + missing_values)
            if self.random() < chance
            else value
        )

    def moment(self) -> datetime:
        days = self.choice((-30, 0, 0, 30, 60, 89, 120, -25_000))
        return datetime(2024, 2, 1) + timedelta(
            days=days, microseconds=self.choice((0, 0, 1, -1))
        )

    def readings_of(self, pwsid: str) -> list[dict]:
        state = self.choice(self.STATES)
        detection_rate = self.choice((0.0, 0.4, 0.9))
        contaminants = self.choice(
            (PANEL, COMMON_CONTAMINANTS, COMMON_CONTAMINANTS, PANEL[5:10])
        )
        rows = []
        for sample_index in range(self.choice((1, 2, 4, 9))):
            sample = {
                "facility_id": self.spoil("01", "1", "02", chance=0.2),
                "sample_id": self.spoil(f"{pwsid}/{sample_index}", "shared", "shared"),
                "collection_date": self.spoil(
                    self.choice(self.DATES), *self.BAD_DATES, chance=0.2
                ),
            }
            rows += [
                {**sample, **self.result(pwsid, name, state, detection_rate)}
                for name in contaminants
            ]
        return rows

    def result(
        self, pwsid: str, contaminant: str, state: str | None, detection_rate: float
    ) -> dict:
        detected = self.random() < (
            detection_rate if contaminant in COMMON_CONTAMINANTS else 0.02
        )
        value = self.spoil(self.randrange(4, 24) / 4, 0.0, -0.0, -2.0, 640.0)
        return {
            "pwsid": self.spoil(pwsid, chance=0.01),
            "contaminant": self.spoil(contaminant, "pfoa", 'a "b", c', chance=0.01),
            "mrl": self.spoil(2.0, 1.0, 4.0, 0.0, -0.0, chance=0.1),
            "units": self.spoil("ug/L", "ng/L", "mg/L", *EDGE_CASE_TEXTS, chance=0.2),
            "analytical_results_sign": self.spoil(
                "=" if detected else "<", "< ", "<=", chance=0.02
            ),
            "analytical_result_value": (
                value if detected or self.random() < 0.05 else None
            ),
            "state": self.spoil(state, *self.STATES, chance=0.01),
            "remark": self.spoil(None, "long " * 3_000, *EDGE_CASE_TEXTS),
        }

    def service_zip(self, systems: list[str]) -> dict:
        prefix = self.choice(
            (6, 6, self.randrange(60), self.randrange(60), self.randrange(60))
        )
        edge_cases = (
            "00000",
            "601",
            "1",
            " 0060",
            "00601-1234",
            "n/a x",
            'a"b',
            "０" * 5,
        )
        suffix = self.randrange(3 if prefix != 6 else 40)
        zipcode = self.spoil(f"{prefix:03}{suffix:02}", *edge_cases, chance=0.2)
        return {"pwsid": self.spoil(self.choice(systems)), "zipcode": zipcode}

    def answer(self, reading_row: dict) -> dict:
        question, responses = self.choice(
            (
                ("PFASOccurrence", ("Yes", "DK", "No", "No", "yes", "Maybe", None)),
                ("PotentialPFASSources", ("Yes", "DK", "No", "No", "ZZ", None)),
                ("PotentialPFASSourcesDetail", (*SOURCE_CODES, "ZZ", "AO;MB")),
                ("PFASTreatment", ("NMT", "NMT", "NMT", "GAC", "nmt")),
            )
        )
        return answer(
            self.spoil(reading_row["pwsid"], "unsampled"),
            self.spoil(question, "Other"),
            self.spoil(self.choice(responses), "AO", "Yes", "tab\there"),
            sample_id=reading_row["sample_id"],
            received_at=self.moment(),
            other_text=self.spoil(None, *EDGE_CASE_TEXTS),
        )

    def registry_entry(self, systems: list[str]) -> dict:
        counts = [
            self.spoil(self.choice(self.NUMBERS), *self.BAD_NUMBERS, chance=0.2)
            for _ in range(2)
        ]
        source = self.spoil(self.choice(("GW", "SW")), "GU", "gw", chance=0.3)
        return {
            **registered(
                self.spoil(self.choice(systems)), counts[0], source, counts[1]
            ),
            "pws_name": self.choice(EDGE_CASE_TEXTS),
            "state_code": self.choice(self.STATES),
            "pws_activity_code": self.spoil("A", "I", "a", chance=0.3),
            "owner_type_code": self.spoil(self.choice("LPMS")),
        }

    def filing(self, systems: list[str]) -> dict:
        population = self.choice(("12", "12.0", "12", "500", "0", "-0", "x", None))
        dates = (
            None,
            date(1890, 5, 5),
            date(2023, 1, 1),
            date(2023, 1, 2),
            date(2024, 1, 1),
        )
        return {
            **registered(
                self.spoil(self.choice(systems)), population, self.spoil("GW"), None
            ),
            "effective_date": self.choice(dates),
        }

    def revision(self, revision_id: int, readings: list[dict]) -> dict:
        target = self.choice(readings[:100])
        source = self.choice(readings)
        result = {
            name: self.choice((target, target, source))[name] for name in RESULT_COLUMNS
        }
        kind = self.spoil(self.choice(("upsert", "delete")), "hold", "DELETE")
        return revision(revision_id, kind, self.choice((None, 1, 1, 2)), result)

    def lab_files(self, readings: list[dict]) -> list[dict]:
        bodies = [self.lab_file(readings) for _ in range(30)]
        header = ",".join(STANDARD_HEADERS)
        bodies += [None, "", "NA", "\ufeff", "\r\n\n", "\r\n\n", " "]
        bodies += [header, f'\n{header}\n""\n \n']
        bodies += self.choices(bodies, k=8)
        return [
            {"file_name": f"{index}.csv", "body": body}
            for index, body in enumerate(bodies)
        ]

    def lab_file(self, readings: list[dict]) -> str:
        headers = self.sample([*STANDARD_HEADERS, "Note"], self.choice((10, 10, 10, 9)))
        buffer = io.StringIO(newline="")
        quoting = self.choice((csv.QUOTE_MINIMAL, csv.QUOTE_ALL))
        writer = csv.writer(
            buffer, lineterminator=self.choice(("\n", "\r\n")), quoting=quoting
        )
        writer.writerow(headers)
        for row in self.choices(readings[:40], k=self.randrange(12)):
            fields = [
                row[STANDARD_HEADERS.get(header, "remark")] for header in headers
            ] + [""]
            fields = [
                self.spoil(field, "1,200", " 1e3 ", chance=0.03) for field in fields
            ]
            field_count_delta = self.choice((0, 0, 0, 0, 1, -3, -len(headers)))
            writer.writerow(fields[: len(headers) + field_count_delta])
        return self.choice(("", "\ufeff")) + buffer.getvalue()
