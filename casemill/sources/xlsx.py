"""Read cell values from ``.xlsx`` workbooks (ECMA-376), for which Spark has no reader. Runs on executors."""

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from datetime import datetime, timedelta
from decimal import Decimal
from typing import NamedTuple
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

# Exceptions that reading a corrupt, encrypted or non-XLSX file can raise.
WORKBOOK_READ_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    OSError,
    LookupError,
    ValueError,
    ArithmeticError,
    RuntimeError,
)

# IDs of the built-in date number formats.
_DATE_FORMAT_IDS = ("14", "15", "16", "17", "22")

_FORMAT_LITERALS = re.compile(r'"[^"]*"|\[[^]]*]|\\.')
_ESCAPED_CHAR_PATTERN = re.compile(r"_x((?![dD][89a-fA-F])[0-9a-fA-F]{4})_")


class Sheet(NamedTuple):
    name: str
    part: str


class Workbook:
    """Workbook reader that returns cells as strings, as in a CSV export, with dates in ISO format."""

    def __init__(self, content: bytes) -> None:
        self._archive = zipfile.ZipFile(io.BytesIO(content))
        root = ElementTree.fromstring(self._archive.read("xl/workbook.xml"))
        targets = {
            rel.get("Id"): rel.get("Target")
            for rel in self._part("xl/_rels/workbook.xml.rels")
        }
        self.sheets = [
            Sheet(
                sheet.attrib["name"], posixpath.join("/xl", targets[rel_id]).lstrip("/")
            )
            for sheet in root.iterfind("{*}sheets/{*}sheet")
            for attribute, rel_id in sheet.items()
            if attribute.endswith("}id")
        ]
        uses_1904_epoch = any(
            item.get("date1904") in ("1", "true")
            for item in root.iterfind("{*}workbookPr")
        )
        self._day_zero = (
            datetime(1904, 1, 1) if uses_1904_epoch else datetime(1899, 12, 30)
        )
        self._shared_texts = [
            _text(item) for item in self._part("xl/sharedStrings.xml")
        ]
        self._date_styles = _date_styles(self._part("xl/styles.xml"))

    def rows(self, sheet: Sheet) -> Iterator[list[str | None]]:
        """Yield each row of the sheet that has at least one cell. Empty cells are None."""
        with self._archive.open(sheet.part) as part:
            for _, element in ElementTree.iterparse(part):
                if not element.tag.endswith("}row"):
                    continue
                values: list[str | None] = []
                for cell in element.iterfind("{*}c"):
                    values += [None] * (
                        _parse_column_number(cell.get("r", "")) - len(values) - 1
                    )
                    values.append(self._value(cell) or None)
                element.clear()
                if values:
                    yield values

    def _value(self, cell: Element) -> str | None:
        cell_type = cell.get("t", "n")
        value = cell.findtext("{*}v")
        if cell_type == "inlineStr":
            return "".join(map(_text, cell.iterfind("{*}is")))
        if not value:
            return None
        if cell_type == "s":
            return self._shared_texts[int(value)]
        if cell_type == "b":
            return "TRUE" if value == "1" else "FALSE"
        if cell_type == "n":
            return (
                cell.get("s", "0") in self._date_styles and self._date(float(value))
            ) or format(Decimal(value), "f")
        return value

    def _date(self, days: float) -> str | None:
        if self._day_zero.year == 1899 and days < 60:
            # Excel's 1900 date system incorrectly treats 1900 as a leap year.
            days += 1
        try:
            return (self._day_zero + timedelta(seconds=round(days * 86_400))).isoformat(
                " "
            )
        except OverflowError:
            return None

    def _part(self, name: str) -> Element:
        return ElementTree.fromstring(
            self._archive.read(name)
            if name in self._archive.namelist()
            else "<absent/>"
        )


def _text(item: Element) -> str:
    """Extract a plain or rich-text string, excluding phonetic runs."""
    text = "".join(
        node.text or ""
        for path in ("{*}t", "{*}r/{*}t")
        for node in item.iterfind(path)
    )
    return _ESCAPED_CHAR_PATTERN.sub(lambda match: chr(int(match[1], 16)), text)


def _date_styles(styles: Element) -> set[str]:
    """Return the indices of cell styles whose number format includes a day or year."""
    format_ids = set(_DATE_FORMAT_IDS)
    for custom_format in styles.iterfind("{*}numFmts/{*}numFmt"):
        if re.search(
            "[dy]",
            _FORMAT_LITERALS.sub("", custom_format.attrib["formatCode"]),
            re.IGNORECASE,
        ):
            format_ids.add(custom_format.attrib["numFmtId"])
    return {
        str(i)
        for i, style in enumerate(styles.iterfind("{*}cellXfs/{*}xf"))
        if style.get("numFmtId") in format_ids
    }


def _parse_column_number(address: str) -> int:
    """Return the 1-based column number, e.g. 1 for ``A7`` and 27 for ``AA7``.

    Return 0 for a cell without an address, which directly follows the previous cell.
    """
    letters = address.rstrip("0123456789")
    if len(letters) > 3:
        raise ValueError(f"No sheet has a cell {address}")
    return sum(
        (ord(letter) - ord("A") + 1) * 26**position
        for position, letter in enumerate(reversed(letters))
    )
