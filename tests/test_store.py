"""The per-trust store: whole replacements, no work for unchanged trusts, order kept with the rows."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from tests.builders import asset, filing_text, index_file, index_line, inputs
from trustpanel.operators import assets as A
from trustpanel.operators import quality as Q
from trustpanel.plans import build as B
from trustpanel.plans.pipeline import Pipeline
from trustpanel.session import even_reads
from trustpanel.sources.tables import Inputs


def file_name(cik, n):
    return f"edgar/data/{cik}/0000900000-20-{n:06d}.txt"


def path(cik, n):
    return f"raw/{cik:010d}/0000900000-20-{n:06d}.txt"


def line(form, cik, date, n):
    return index_line(form, f"MADE-UP TRUST {cik}", str(cik), date, file_name(cik, n))


LINES = index_file("full-index/2020Q1_form.idx", [
    line(form, cik, date, 10 * cik + i) for cik in (12, 5)
    for i, (form, date) in enumerate([("424B2", "2020-01-10"), ("ABS-EE", "2020-02-15"), ("ABS-EE", "2020-03-15")])])
TEXTS = {path(cik, 10 * cik + i): filing_text([asset(n, begin=f"0{i}-01-2020", end=f"0{i}-28-2020") for n in "213"])
         for cik in (12, 5) for i in (1, 2)}


@pytest.fixture()
def parses(monkeypatch):
    """The filings that each parse is asked for."""
    asked = []
    parse = A.ParsedFilings.__init__

    def counted(self, eligible, *args, **kwargs):
        asked.append(eligible.count())
        parse(self, eligible, *args, **kwargs)
    monkeypatch.setattr(A.ParsedFilings, "__init__", counted)
    return asked


def test_refresh_parses_only_changed_trusts(spark, scratch, parses):
    now = inputs(spark, LINES, TEXTS)
    B.build_with_state(Pipeline(spark, now), scratch)
    assert parses == [4]
    assert B.refresh_panels(spark, now, scratch).count() == 12
    assert parses == [4]
    other = Inputs(now.index_lines, now.raw_listing.withColumn(
        "length", F.when(F.col("path") == path(5, 51), F.col("length") + 1).otherwise(F.col("length"))),
        now.raw_texts, now.data_dictionary)
    assert B.refresh_panels(spark, other, scratch).count() == 12
    assert parses == [4, 2]
    typed = Inputs(now.index_lines, other.raw_listing, now.raw_texts, now.data_dictionary.withColumn(
        "data_type", F.when(F.col("variable") == "originalLoanAmount", "float").when(
            F.col("variable") == "yearBuiltNumber", "string").otherwise(F.col("data_type"))))
    B.refresh_panels(spark, typed, scratch)
    assert parses == [4, 2, 4]


def test_a_finished_run_is_not_parsed_again(spark, scratch, parses):
    tables = os.path.join(scratch, "tables")
    now = inputs(spark, LINES, TEXTS)
    for name in ("index_lines", "raw_listing", "raw_texts", "data_dictionary"):
        getattr(now, name).write.parquet(f"{tables}/{name}.parquet")
    first = B.build_panels_resumable(spark, tables, f"{scratch}/out", batches=2)
    done = list(parses)
    again = B.build_panels_resumable(spark, tables, f"{scratch}/out", batches=2)
    assert sum(done) == 4 and parses == done
    assert first.count() == again.count() == 12


def test_a_write_that_stops_half_way_changes_nothing(spark, scratch, monkeypatch):
    p = Pipeline(spark, inputs(spark, LINES, TEXTS))
    store = B.PanelStore.for_pipeline(p, scratch)
    B.write_panels(p, store)
    before = {name: sorted(store.read(name).collect()) for name in B.DATASETS}

    def stop(self, df):
        raise RuntimeError("stopped before the commit")
    with monkeypatch.context() as m:
        m.setattr(B.Snapshots, "commit", stop)
        with pytest.raises(RuntimeError):
            store.replace(p.eligible_trusts(), **{k: df.limit(0) for k, df in B.panel_datasets(p).items()})
    assert {name: sorted(store.read(name).collect()) for name in B.DATASETS} == before
    store.replace(p.eligible_trusts().where("cik = '0000000005'"),
                  **{k: df.limit(0) for k, df in B.panel_datasets(p).items()})
    assert {r["CIK"] for r in store.read("loan").collect()} == {"0000000012"}


def test_schemas_come_from_the_dictionary(spark, scratch):
    p = Pipeline(spark, inputs(spark, LINES, TEXTS))
    schemas = B.PanelStore.for_pipeline(p, scratch).schemas
    built = {"loan": p.loan_panel, "prop": p.property_panel, "failed": B.S.published_failed(p.failed)}
    for name, df in built.items():
        assert [(f.name, f.dataType) for f in schemas[name]] == [(f.name, f.dataType) for f in df.schema], name


def test_consolidated_rows_follow_first_appearance(spark, scratch):
    p = Pipeline(spark, inputs(spark, LINES, TEXTS))
    store = B.PanelStore.for_pipeline(p, f"{scratch}/trusts")
    B.write_panels(p, store)
    rows = sorted(B.consolidate_store(store, f"{scratch}/all")["loan"].collect(), key=lambda r: r["position"])
    assert [(r["loanID"], r[Q.END].month) for r in rows] == [
        (f"{cik}-{n}", month) for cik in ("0000000005", "0000000012") for n in "213" for month in (1, 2)]


def test_failed_filings_of_many_trusts_are_written_by_several_tasks(spark, scratch):
    store = B.PanelStore(spark, scratch, {"failed": B.S.published_failed_schema()})
    rows = spark.createDataFrame([(f"{n:010d}",) for n in range(40)], "CIK string").select(
        "CIK", *[F.lit(None).cast(f.dataType).alias(f.name) for f in store.schemas["failed"] if f.name != "CIK"])
    store.replace(rows.select(F.col("CIK").alias("cik")), failed=rows)
    files = glob.glob(f"{scratch}/failed/version=*/CIK=*/part-*")
    assert len(files) == 40 == store.read("failed").count()
    assert len({os.path.basename(f).split("-")[1] for f in files}) > 1


def test_even_reads_divide_files_further_and_leave_the_settings(spark, scratch):
    spark.range(64).repartition(16).write.parquet(f"{scratch}/t")
    parts = lambda: spark.read.parquet(f"{scratch}/t").rdd.getNumPartitions()
    name = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = parts(), spark.conf.get(name)
    with even_reads(spark):
        inside = parts()
    assert inside == 16 > before[0]
    assert (parts(), spark.conf.get(name)) == before
