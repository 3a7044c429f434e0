"""A plain-Python statement of the asset jobs, used only to check the Spark jobs.

It reads the eligible filings with the DuckDB statement and parses each text
with the standard library's namespace-aware XML parser, one filing at a time.
"""

from __future__ import annotations

import datetime as dt
import re
import xml.etree.ElementTree as ET
from collections import Counter, defaultdict

from trustpanel.plans import checks_sql

LOAN_FIELDS = ("originalLoanAmount", "originationDate", "maturityDate", "originalInterestRatePercentage",
               "interestRateSecuritizationPercentage", "NumberProperties", "NumberPropertiesSecuritization")
CODES = ("repurchaseReplacementReasonCode", "liquidationPrepaymentCode", "workoutStrategyCode", "modificationCode")
PROV = ("CIK", "trustName", "prospectusDate", "formType", "dateFiled", "accessionNumber", "loanID")
INT_RE = re.compile(r"^[+-]?[0-9]+$")
FLOAT_RE = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")
DATE_RES = (
    (re.compile(r"^(\d{1,2})-(\d{1,2})-(\d{4})$"), (3, 1, 2)),
    (re.compile(r"^(\d{4})-(\d{1,2})-(\d{1,2})$"), (1, 2, 3)),
    (re.compile(r"^(\d{1,2})/(\d{1,2})/(\d{4})$"), (3, 1, 2)),
)


def block_of(text):
    close = text.find("</assetData>")
    if close < 0:
        return None
    start = text[:close].rfind("<assetData")
    if start < 0:
        return None
    return text[start:close + len("</assetData>")]


def local(tag):
    return tag.split("}", 1)[1] if tag.startswith("{") else tag


def ns(tag):
    return tag[1:].split("}", 1)[0] if tag.startswith("{") else ""


def children(el, default_ns):
    return [c for c in el if ns(c.tag) == default_ns]


def text_of(el):
    return (el.text or "").strip() if el is not None else None


def parse_date(v):
    for rx, (y, m, d) in DATE_RES:
        g = rx.match(v)
        if g:
            try:
                return dt.date(int(g.group(y)), int(g.group(m)), int(g.group(d)))
            except ValueError:
                return None
    return None


def cast(v, t):
    if v is None or v == "":
        return None
    if t == "float":
        return float(v) if FLOAT_RE.match(v) else None
    if t == "int":
        return int(v) if INT_RE.match(v) else None
    if t == "boolean":
        return True if v in ("True", "true", "T", "1") else False if v in ("False", "false", "F", "0") else None
    if t == "datetime":
        return parse_date(v)
    return v


class Asset:
    def __init__(self, el, default_ns):
        self.kids = defaultdict(list)
        for c in children(el, default_ns):
            self.kids[local(c.tag)].append(c)
        self.default_ns = default_ns

    def first(self, name):
        return self.kids[name][-1] if self.kids.get(name) else None

    def value(self, name):
        v = text_of(self.first(name))
        return v if v else None

    @property
    def asset_number(self):
        return self.value("assetNumber")

    @property
    def is_loan(self):
        return bool(self.kids.get("property")) and any(self.kids.get(f) for f in LOAN_FIELDS)

    def count_text(self):
        for f in ("NumberProperties", "NumberPropertiesSecuritization"):
            v = self.value(f)
            if v:
                return v
        return None

    @property
    def property_count(self):
        v = self.count_text()
        if v is None:
            return len(self.kids.get("property", []))
        return int(v) if INT_RE.match(v) else None

    @property
    def kept(self):
        if not self.is_loan:
            return False
        pc, n = self.property_count, self.asset_number
        return pc == 1 and not (n and ("." in n or "-" in n))

    def prop(self):
        ps = self.kids.get("property") or []
        return Asset(ps[0], self.default_ns) if ps else None


def analyse(text, loan_dict, prop_dict):
    """(status, reason, assets) of one filing text."""
    block = block_of(text) if text is not None else None
    if block is None:
        return "no_asset_block", "no_asset_block", []
    try:
        root = ET.fromstring(block)
    except ET.ParseError:
        return "ok", "malformed_xml", None
    dns = ns(root.tag)
    assets = [Asset(c, dns) for c in root if c.tag == (f"{{{dns}}}assets" if dns else "assets")]
    if not assets:
        return "ok", "no_assets", assets
    if any(a.is_loan and a.asset_number is None for a in assets):
        return "ok", "missing_asset_number", assets
    if any(a.is_loan and a.count_text() is not None and not INT_RE.match(a.count_text()) for a in assets):
        return "ok", "bad_property_count", assets

    def bad(a, dictionary):
        for v, t in dictionary:
            if t in ("float", "int") and v not in PROV and v != "propertyID":
                x = a.value(v) if a is not None else None
                if x and not (INT_RE if t == "int" else FLOAT_RE).match(x):
                    return True
        return False
    if any(a.kept and (bad(a, [(v, t) for v, t in loan_dict if v not in CODES]) or bad(a.prop(), prop_dict))
           for a in assets):
        return "ok", "bad_numeric", assets
    return "ok", None, assets


def build(con):
    """Python results of the asset jobs over the tables registered in `con`."""
    d = con.sql("SELECT entity, variable, data_type FROM data_dictionary ORDER BY entity, ordinal").fetchall()
    loan_dict = [(v, t) for e, v, t in d if e == "loan"]
    prop_dict = [(v, t) for e, v, t in d if e == "property"]
    elig = con.sql(checks_sql.ELIGIBLE_FILINGS_SQL).fetchdf().to_dict("records")
    texts = dict(con.sql("SELECT path, text FROM raw_texts").fetchall())
    per_filing = {}
    for r in elig:
        key = (r["cik"], r["accession_number"])
        if key not in per_filing:
            per_filing[key] = analyse(texts.get(r["file_path"]), loan_dict, prop_dict)
    failed = [(r["source_file"], r["line_no"], per_filing[(r["cik"], r["accession_number"])][1]) for r in elig
              if per_filing[(r["cik"], r["accession_number"])][1] is not None]
    records = []
    for (cik, acc), (status, reason, assets) in per_filing.items():
        if status == "ok" and reason != "malformed_xml":
            for i, a in enumerate(assets):
                records.append((cik, acc, i, a.asset_number, a.is_loan, a.property_count, a.kept))
    typed, props = [], []
    for r in elig:
        status, reason, assets = per_filing[(r["cik"], r["accession_number"])]
        if reason is not None:
            continue
        for i, a in enumerate(assets):
            if not a.kept:
                continue
            prov = {"CIK": r["cik"], "trustName": r["trust_name"], "prospectusDate": r["prospectus_date"].date()
                    if hasattr(r["prospectus_date"], "date") else r["prospectus_date"],
                    "formType": r["form_type"], "dateFiled": r["date_filed"].date()
                    if hasattr(r["date_filed"], "date") else r["date_filed"],
                    "accessionNumber": r["accession_number"], "loanID": f"{r['cik']}-{a.asset_number}",
                    "assetNumber": a.asset_number}
            row = {}
            for v, t in loan_dict:
                if v in prov:
                    row[v] = prov[v]
                elif v in CODES:
                    vals = [text_of(e) for e in a.kids.get(v, []) if text_of(e)]
                    row[v] = ",".join(vals) if vals else None
                else:
                    row[v] = cast(a.value(v), t)
            row.update(source_file=r["source_file"], line_no=r["line_no"], asset_pos=i)
            typed.append(row)
            p = a.prop()
            prow = {}
            for v, t in prop_dict:
                if v in prov or v == "propertyID":
                    prow[v] = prov["loanID"] if v == "propertyID" else prov[v]
                else:
                    prow[v] = cast(p.value(v) if p is not None else None, t)
            props.append(prow)
    # Quality control.
    best = {}
    for row in typed:
        k = (row["loanID"], row["reportingPeriodBeginningDate"], row["reportingPeriodEndDate"])
        o = (row["dateFiled"], row["source_file"], row["line_no"], row["asset_pos"])
        if k not in best or o > best[k][0]:
            best[k] = (o, row)
    winners = [r for _, r in best.values()]

    def bucket(x):
        return None if x is None else int(round(x / 100.0)) * 100  # Python rounds halves to even

    counts = defaultdict(Counter)
    for r in winners:
        b = bucket(r["originalLoanAmount"])
        if b is not None:
            counts[r["loanID"]][b] += 1
    mode = {k: sorted(c.items(), key=lambda kv: (-kv[1], kv[0]))[0][0] for k, c in counts.items()}
    loans = [r for r in winners if bucket(r["originalLoanAmount"]) is not None
             and bucket(r["originalLoanAmount"]) == mode.get(r["loanID"])]
    keys = {(r["loanID"], r["accessionNumber"]) for r in loans}
    props = [p for p in props if (p["loanID"], p["accessionNumber"]) in keys]
    return {"failed": failed, "records": records, "typed": typed, "loans": loans, "props": props,
            "loan_names": [v for v, _ in loan_dict], "prop_names": [v for v, _ in prop_dict]}
