"""Sequential pure-Python reference implementation of the XML load, used to verify Spark jobs."""

import datetime
import re
from decimal import ROUND_HALF_UP, Decimal
from xml.etree import ElementTree

from tests.helpers import build

TXN_PATHS = [
    "customer",
    "country",
    "sale/date",
    "sale/product",
    "sale/qty",
    "sale/total",
]
REP_PATHS = ["name/first", "name/sur", "territory", "commission"]


def _matches(pattern, text):
    return text is not None and re.fullmatch(pattern, text.strip(" \t\r\n"), re.ASCII)


def to_id(text):
    return int(text) if _matches(r"\d{1,18}", text) else None


def to_rep_id(text):
    return to_id(text and text.replace("r", "", 1))


def to_number(text):
    return Decimal(text) if _matches(r"[+-]?\d{1,9}(\.\d{1,9})?", text) else None


def to_units(text):
    return None if to_number(text) is None else int(to_number(text))


def to_money(text):
    number = to_number(text)
    return None if number is None else number.quantize(Decimal("0.01"), ROUND_HALF_UP)


def to_date(text):
    date_match = _matches(r"(\d\d?)[/-](\d\d?)[/-](\d{4})", text)
    try:
        return (
            datetime.date(int(date_match[3]), int(date_match[1]), int(date_match[2]))
            if date_match
            else None
        )
    except ValueError:
        return None


def text_of(element):
    return None if element is None else "".join(element.itertext())


def records(document, tag):
    """Return the document's ``tag`` elements, or None if the XML is malformed."""
    try:
        content = document if isinstance(document, bytes) else document.encode()
        return list(ElementTree.fromstring(content).iter(tag))
    except (ElementTree.ParseError, LookupError):
        return None


def _find(record, path, any_depth):
    return record.find(".//" + path.split("/")[-1] if any_depth else path)


def raw_txn(record, any_depth=False):
    fields = [_find(record, path, any_depth) for path in TXN_PATHS]
    currency = None if fields[-1] is None else fields[-1].get("currency")
    return record.get("txnID"), record.get("repID"), *map(text_of, fields), currency


def raw_rep(record, any_depth=False):
    return record.get("rID"), *(
        text_of(_find(record, path, any_depth)) for path in REP_PATHS
    )


def typed_txn(record):
    txn_id, rep_id, customer, country, sale_date, product, qty, total, _ = raw_txn(
        record
    )
    names = customer, country, product
    return (
        to_id(txn_id),
        to_id(rep_id),
        *names,
        to_date(sale_date),
        to_units(qty),
        to_money(total),
    )


def typed_rep(record):
    rid, *names, commission = raw_rep(record)
    return to_rep_id(rid), *names, to_number(commission)


def assign_surrogate_keys(staged_values):
    surrogate_keys = {}
    for position, value in enumerate(staged_values, 1):
        surrogate_keys.setdefault(value, position)
    return surrogate_keys


class ReferenceLoad:
    def __init__(self, data_dir):
        archive = build.read_table(data_dir, "xml_files")
        self.archive = {
            row["file_path"]: row["xml_text"]
            for row in archive
            if row["file_path"].endswith(".xml")
        }
        self.files = {
            name: self.archive[name] for name in sorted(self.archive) if "/" not in name
        }
        self.rep_files = [name for name in self.files if "pharmaReps" in name]
        self.txn_files = [name for name in self.files if "pharmaReps" not in name]
        self.sales_files = [name for name in self.files if "pharmaSalesTxn" in name]

        self.verdicts = {name: self.verdict(name, "txn") for name in self.txn_files}
        self.reps, seen_rep_ids = {}, set()
        for name in self.rep_files:
            status, *counts = self.verdict(name, "rep")
            if status == "ok":
                file_reps = {
                    row[2]: row[2:] for row in self.rows([name], "rep", typed_rep)
                }
                if seen_rep_ids.isdisjoint(file_reps):
                    self.reps.update(file_reps)
                else:
                    status = "duplicate_key"
                seen_rep_ids.update(file_reps)
            self.verdicts[name] = (status, *counts)

    def verdict(self, file_name, tag):
        elements = records(self.files[file_name], tag)
        if elements is None:
            return "ill_formed", None, None, None
        required_values = [
            typed_txn(r)[-2:] if tag == "txn" else typed_rep(r)[::4] for r in elements
        ]
        invalid_positions = [
            position
            for position, values in enumerate(required_values, 1)
            if None in values
        ]
        return (
            "bad_value" if invalid_positions else "ok",
            len(elements),
            len(invalid_positions),
            min(invalid_positions, default=None),
        )

    def rows(self, file_names, tag, parse_record):
        """Return ``(file, position, *parse_record(record))`` for each record in the given files."""
        return [
            (name, position, *parse_record(record))
            for name in file_names
            for position, record in enumerate(records(self.archive[name], tag) or [], 1)
        ]

    def accepted(self, file_names):
        return [name for name in file_names if self.verdict(name, "txn")[0] == "ok"]

    def staged_products(self):
        product_names = []
        for name in self.accepted(self.txn_files):
            txns = records(self.files[name], "txn")
            elements = (
                element for txn in txns for element in txn.findall("sale/product")
            )
            product_names += dict.fromkeys(map(text_of, elements))
        return product_names

    def staged_customers(self):
        return [
            row[4:6] for row in self.rows(self.accepted(self.txn_files), "txn", raw_txn)
        ]

    def sales(self):
        return self.rows(self.accepted(self.sales_files), "txn", typed_txn)
