"""A deliberately simple, file-by-file reference harmonizer for verifying the Spark jobs."""

import csv
import html
import io
import math
import re
import unicodedata
import zipfile
from collections import defaultdict
from itertools import combinations

import pyarrow.parquet as pq

from equipanel.operators import layouts


class ReferenceLanding:
    """Pure-Python harmonization of the landing files stored in a tables directory."""

    def __init__(self, tables_dir: str) -> None:
        def read_table(name: str) -> list[dict]:
            return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()

        self.codes = defaultdict(set)
        for row in read_table("country_aliases"):
            self.codes[_normalize_text(row["alias"])].add(row["country_iso3"])
        self.contents = {
            row["path"]: row["content"] for row in read_table("landing_files")
        }

        # Rows (None if unreadable) and layout per candidate file, and the paths selected to load.
        self.rows, self.layouts, self.chosen = {}, {}, []
        for folder in {path.split("/")[0] for path in self.contents}:
            for indicator in read_table("indicator_catalog"):
                indicator_id = indicator["indicator_id"]
                paths = [
                    f"{folder}/unesco/{indicator_id}.{extension}"
                    for extension in ("xlsx", "xls", "csv")
                ]
                if indicator["source"] == "WorldBank":
                    paths = [f"{folder}/wb_{indicator_id}.zip"]
                existing_paths = [path for path in paths if path in self.contents]
                self.chosen += existing_paths[:1]
                for path in existing_paths:
                    raw_rows = _read_rows(path, self.contents[path])
                    self.rows[path] = raw_rows and self._observations(
                        path, raw_rows, indicator
                    )

    def candidates(self, name: str) -> set[str]:
        """Return the codes of aliases within one edit of `name` or matching a word n-gram of it."""
        normalized = _normalize_text(name)
        words = name.split(" ")
        alphabet = {"", *"".join(self.codes)}
        edit_spans = [
            (i, i + width) for i in range(len(normalized) + 1) for width in (0, 1)
        ]
        edits = {
            normalized[:start] + char + normalized[end:]
            for start, end in edit_spans
            for char in alphabet
        }
        ngrams = {
            _normalize_text("".join(words[a:b]))
            for a, b in combinations(range(len(words) + 1), 2)
        }
        return {code for text in edits | ngrams for code in self.codes.get(text, ())}

    def _observations(
        self, path: str, raw_rows: list[list[str]], indicator: dict
    ) -> list[tuple]:
        header = raw_rows[0]

        def find_column(options):
            return next((option for option in options if option in header), None)

        name_col, code_col = find_column(layouts.NAME_HEADERS), find_column(
            layouts.CODE_HEADERS
        )
        year_col, value_col, unit_col = None, None, None
        unpivot_cols = [column for column in header if re.fullmatch(r"\d{4}", column)]
        if path.endswith(".zip"):
            layout, name_col, code_col = "bank", "Country Name", "Country Code"
            unpivot_cols = [
                column for column in header if column not in (name_col, code_col)
            ]
        elif "GeoAreaName" in header:
            layout, name_col, code_col, unit_col = (
                "portal",
                "GeoAreaName",
                None,
                find_column(["Units", "Unit"]),
            )
        elif unpivot_cols and not find_column(layouts.YEAR_HEADERS):
            layout = "wide"
        else:
            layout = "long"
            year_col = find_column(layouts.YEAR_HEADERS)
            value_col = find_column(layouts.VALUE_HEADERS)
        self.layouts[path] = (
            layout,
            name_col,
            code_col,
            year_col,
            value_col,
            unit_col,
            len(unpivot_cols),
        )

        observations = []
        for row in raw_rows[1:]:
            null_values = ("", "NA", "N/A", "n/a", "NaN", "null")
            get_cell = {
                column: text
                for column, text in zip(header, row)
                if text not in null_values
            }.get
            matches = self.codes[_normalize_text(get_cell(name_col, ""))]
            use_alias_code = (
                layout in ("portal", "wide") and code_col is None and len(matches) == 1
            )
            country = (
                min(matches) if use_alias_code else get_cell(code_col),
                get_cell(name_col),
            )
            unit = get_cell(unit_col) if unit_col else indicator["unit"]
            metadata = (unit, indicator["source"], None, None, False, None)
            year_value_pairs = [(column, get_cell(column)) for column in unpivot_cols]
            if layout == "long":
                year_value_pairs = [(get_cell(year_col), get_cell(value_col))]
            for year, value in year_value_pairs:
                observations.append(
                    (
                        *country,
                        _parse_year(year),
                        indicator["indicator_id"],
                        _parse_number(value),
                        *metadata,
                    )
                )
        return observations


def _read_rows(path: str, content: bytes) -> list[list[str]] | None:
    try:
        if path.endswith((".xlsx", ".xls")):
            return _read_sheet(zipfile.ZipFile(io.BytesIO(content)))
        if path.endswith(".zip"):
            archive = zipfile.ZipFile(io.BytesIO(content))
            content = archive.read(
                [n for n in archive.namelist() if re.match(r"API_.*\.csv$", n)][0]
            )
        text = io.StringIO(content.decode("utf-8-sig"), newline="")
    except (zipfile.BadZipFile, IndexError, UnicodeDecodeError):
        return None
    return list(filter(None, csv.reader(text)))[2 * path.endswith(".zip") :] or None


def _read_sheet(workbook: zipfile.ZipFile) -> list[list[str]]:
    def read_part(name: str) -> str:
        return (
            workbook.read(f"xl/{name}").decode()
            if f"xl/{name}" in workbook.namelist()
            else ""
        )

    def extract_text(xml: str) -> str:
        return html.unescape(re.sub("<[^>]*>", "", xml))

    relationship_id = re.search('r:id="(.*?)"', read_part("workbook.xml"))[1]
    sheet_path = re.search(
        f'Id="{relationship_id}"[^>]*Target="(.*?)"',
        read_part("_rels/workbook.xml.rels"),
    )[1]
    shared_strings = [
        extract_text(item)
        for item in re.findall("(?s)<si>(.*?)</si>", read_part("sharedStrings.xml"))
    ]
    records = [
        {
            column: (
                shared_strings[int(extract_text(body))]
                if 't="s"' in attributes
                else extract_text(body)
            )
            for column, attributes, body in re.findall(
                r'(?s)<c r="([A-Z]+)\d+"([^>]*)>(.*?)</c>', row
            )
        }
        for row in re.findall("(?s)<row.*?</row>", read_part(sheet_path))
    ]
    return [
        [record.get(column, "") for column in records[0]]
        for record in records
        if record
    ]


def _normalize_text(text: str) -> str:
    return "".join(filter(str.isalnum, unicodedata.normalize("NFD", text).lower()))


def _parse_number(text: str | None) -> float | None:
    try:
        number = float(text.replace("_", "x"))
    except (AttributeError, ValueError):
        return None
    return None if math.isnan(number) else number


def _parse_year(text: str | None) -> int | None:
    number = _parse_number(text)
    return int(number) if number is not None and abs(number) < 2**31 else None
