"""Whole-pool panels against a plain-Python statement, and on made-up split entries."""

import os
import re
from collections import Counter, defaultdict

from tests import bruteforce
from tests.builders import asset, filing_text, index_file, index_line, inputs
from tests.compare import _key, _norm, duck, rows_of_spark
from tests.test_assets import CIK, NAME, PAD, acc, row
from trustpanel.operators.quality import BEGIN, END
from trustpanel.plans import build as B
from trustpanel.plans import jobs
from trustpanel.plans.pipeline import Pipeline
from trustpanel.plans.checks_sql import ELIGIBLE_FILINGS_SQL


def plain_pools(con):
    """Loan and property rows of whole pools, loan by loan."""
    names = defaultdict(list)
    for e, v, t in con.sql("SELECT entity, variable, data_type FROM data_dictionary ORDER BY entity, ordinal").fetchall():
        names[e].append((v, t))
    texts, best = dict(con.sql("SELECT path, text FROM raw_texts").fetchall()), {}
    base = lambda n: re.split(r"[.\-]", n)[0] or n
    day = lambda d: d.date() if hasattr(d, "date") else d
    eligible = con.sql(ELIGIBLE_FILINGS_SQL)
    for r in (dict(zip(eligible.columns, x)) for x in eligible.fetchall()):
        _, reason, assets = bruteforce.analyse(texts.get(r["file_path"]), names["loan"], names["property"])
        for pos, a in enumerate(assets if reason is None else []):
            if not a.is_loan:
                continue
            number = base(a.asset_number)
            given = {"CIK": r["cik"], "trustName": r["trust_name"], "prospectusDate": day(r["prospectus_date"]), "formType": r["form_type"],
                     "dateFiled": day(r["date_filed"]), "accessionNumber": r["accession_number"], "loanID": f"{r['cik']}-{number}", "assetNumber": number}
            loan = {}
            for v, t in names["loan"]:
                codes = [x for x in map(bruteforce.text_of, a.kids.get(v, [])) if x]
                loan[v] = given[v] if v in given else (",".join(codes) or None) if v in bruteforce.CODES else bruteforce.cast(a.value(v), t)
            order = (given["dateFiled"], r["source_file"], r["line_no"], a.asset_number == number, pos)
            key = (loan["loanID"], loan[BEGIN], loan[END])
            if key not in best or order > best[key][0]:
                best[key] = (order, loan, given, assets, pos)
    bucket = lambda x: None if x is None else int(round(x / 100)) * 100
    counts = defaultdict(Counter)
    for _, loan, *_ in best.values():
        if loan["originalLoanAmount"] is not None:
            counts[loan["loanID"]][bucket(loan["originalLoanAmount"])] += 1
    mode = {k: min(c, key=lambda b: (-c[b], b)) for k, c in counts.items()}
    loans, props = [], []
    for _, loan, given, assets, pos in best.values():
        if loan["originalLoanAmount"] is None or bucket(loan["originalLoanAmount"]) != mode[loan["loanID"]]:
            continue
        loans.append([loan[v] for v, _ in names["loan"]])
        held = [a for a in assets if a.asset_number and base(a.asset_number) == given["assetNumber"] and a.kids.get("property")]
        split = {a.asset_number: a for a in held if a.asset_number != given["assetNumber"]}
        used = [a for a in assets if a in split.values()] if split else [assets[pos]]
        place = 0
        for a in used:
            elements = a.kids["property"]
            for i, element in enumerate(elements, 1):
                place += 1
                p = bruteforce.Asset(element, a.default_ns)
                own = {**given, "propertyID": f"{given['CIK']}-{a.asset_number}" + (f"-{i:03d}" if len(elements) > 1 else "")}
                props.append([own[v] if v in own else bruteforce.cast(p.value(v), t) for v, t in names["property"]] + [loan[BEGIN], loan[END], place])
    return loans, props


def test_pools_equal_plain_python(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    loans, props = plain_pools(duck(folder))
    store = jobs.build_pools(spark, folder)
    ordered = lambda rows: sorted((tuple(map(_norm, r)) for r in rows), key=_key)
    got = store.read("loan")
    assert rows_of_spark(got, got.columns) == ordered(loans)
    got = store.read("prop")
    assert rows_of_spark(got, got.columns) == ordered(props)
    assert len(props) > len(loans)


def test_split_entries_are_one_loan(spark, scratch):
    named = lambda *names: [{"propertyName": n} for n in names]
    first = filing_text([asset("3-001", amount="500", props=named("A")), asset("3", amount="900", props=named("all")), asset("3-002", amount="400", props=named("B")),
                         asset("3-002", amount="400", props=named("C", "D")), asset("7", NumberProperties="2", props=named("E", "F"), reportPeriodEndActualBalanceAmount="1,000"),
                         asset("-5", props=named("G")), asset("8.1", begin="03-01-2020", props=named("H"))])
    lines = index_file("full-index/2020Q1_form.idx", [index_line("424B2", NAME, CIK, "2020-01-10", f"edgar/data/{CIK}/{acc(100)}.txt"), row("ABS-EE", 1, "2020-02-15")])
    p = Pipeline(spark, inputs(spark, lines, {f"raw/{PAD}/{acc(1)}.txt": first}))
    store = B.PanelStore.for_pools(p, scratch)
    B.write_pools(p, store)
    assert sorted((r["assetNumber"], r["originalLoanAmount"]) for r in store.read("loan").collect()) == [("-5", 1e6), ("3", 900.0), ("7", 1e6), ("8", 1e6)]
    assert store.read("loan").where("reportPeriodEndActualBalanceAmount is not null").isEmpty()
    got = sorted((r["loanID"], r["place"], r["propertyID"], r["propertyName"]) for r in store.read("prop").collect())
    assert got == [(f"{PAD}--5", 1, f"{PAD}--5", "G"), (f"{PAD}-3", 1, f"{PAD}-3-001", "A"), (f"{PAD}-3", 2, f"{PAD}-3-002-001", "C"), (f"{PAD}-3", 3, f"{PAD}-3-002-002", "D"),
                   (f"{PAD}-7", 1, f"{PAD}-7-001", "E"), (f"{PAD}-7", 2, f"{PAD}-7-002", "F"), (f"{PAD}-8", 1, f"{PAD}-8.1", "H")]
