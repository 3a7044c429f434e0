"""Multi-stage runs: the full pipeline, resumable panel builds, refreshes and upserts.

Per-trust datasets live in a `PanelStore`: the loan, prop and failed datasets,
partitioned by version and CIK, plus a manifest that names the version of each
dataset that each trust currently has. Replacing trusts writes their rows as a
new version and then commits a new manifest, which switches all their datasets
at once; a run stopped before that leaves the trusts as they were. A trust
without rows is not in the manifest. Files of earlier runs are never changed.
"""

from __future__ import annotations

import copy
import functools
import itertools
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trustpanel.functions import constants as C
from trustpanel.operators import assets as A
from trustpanel.operators import deals as D
from trustpanel.operators import eligibility as E
from trustpanel.operators import index as I
from trustpanel.operators import quality as Q
from trustpanel.operators import reports as R
from trustpanel.operators.dictionary import panel_schema
from trustpanel.operators.ordering import with_position
from trustpanel.plans.pipeline import Pipeline
from trustpanel.session import TASKS_PER_CORE, even_reads, materialize
from trustpanel.sources import sinks as S
from trustpanel.sources.snapshots import Snapshots, exists
from trustpanel.sources.tables import Inputs

DATASETS = ("loan", "prop", "failed")
MANIFEST_SCHEMA = "CIK string, dataset string, version string, rows bigint"
FINGERPRINT_SCHEMA = "cik string, n bigint, digest string"
# Columns that `quality.panel_order` sorts by, besides the panel's own.
LOAN_ORDER_SCHEMA = ("source_file string, line_no bigint, asset_pos int, "
                     "_first struct<d: date, f: string, l: bigint, p: int>")
_DOWNSTREAM = ("eligible_in_scope", "parsed", "failed", "typed_base", "typed_loans", "typed_properties",
               "superseding", "modes", "loan_panel_full", "property_panel_full", "loan_panel", "property_panel", "observed",
               "pool_assets", "pool_typed", "pool_loans", "pool_properties")


class StopRequested(RuntimeError):
    """Raised when a run is asked to stop after a number of trust batches."""


def for_trusts(p: Pipeline, trusts: DataFrame) -> Pipeline:
    """The same pipeline, sharing its index and gate stages, limited to some trusts."""
    q = copy.copy(p)
    q.__dict__ = {k: v for k, v in p.__dict__.items() if k not in _DOWNSTREAM}
    q.trusts = trusts
    return q


class PanelStore:
    def __init__(self, spark: SparkSession, folder: str, schemas: dict[str, T.StructType]):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.schemas = schemas
        self.snapshots = Snapshots(spark, f"{self.folder}/manifest", MANIFEST_SCHEMA)

    @classmethod
    def for_pools(cls, p: Pipeline, folder: str) -> "PanelStore":
        """A store of whole-pool loans and properties, beside the one of the panels."""
        return cls(p.spark, folder, {"loan": panel_schema(p.dictionary, "loan"), "prop": p.pool_properties.schema})

    @classmethod
    def for_pipeline(cls, p: Pipeline, folder: str) -> "PanelStore":
        return cls(p.spark, folder, {"loan": panel_schema(p.dictionary, "loan"),
                                     "prop": panel_schema(p.dictionary, "property"),
                                     "failed": S.published_failed_schema()})

    def manifest(self) -> DataFrame:
        return self.snapshots.read()

    def _stored(self, name: str) -> T.StructType:
        order = T.StructType.fromDDL(LOAN_ORDER_SCHEMA).fields if name == "loan" else []
        return T.StructType([*self.schemas[name].fields, *order, T.StructField("version", T.StringType())])

    def _scan(self, name: str, versions: list[str]) -> DataFrame:
        path = f"{self.folder}/{name}"
        with even_reads(self.spark):  # There is a folder per trust.
            return self.spark.read.schema(self._stored(name)).option("basePath", path).parquet(
                *[f"{path}/version={v}" for v in versions])

    def replace(self, trusts: DataFrame, **frames: DataFrame) -> None:
        """Replace the given datasets of the given trusts (a cik column) with these rows.

        A trust's rows are brought together before they are written, so it gets as
        many files as its size needs; a large one is split. The failed filings are few
        and short, but have a file per trust too: divided by size, one task would write all.
        """
        version = uuid.uuid4().hex
        new = []
        for name, df in frames.items():
            columns = self._stored(name).fieldNames()[:-1]
            rows = df.select(*columns)
            together = (rows.repartition(TASKS_PER_CORE * self.spark.sparkContext.defaultParallelism, "CIK") if name == "failed"
                        else rows.hint("rebalance", F.col("CIK")))
            together.write.partitionBy("CIK").parquet(f"{self.folder}/{name}/version={version}")
            new.append(self._scan(name, [version]).groupBy("CIK").agg(F.count(F.lit(1)).alias("rows")).select(
                "CIK", F.lit(name).alias("dataset"), F.lit(version).alias("version"), "rows"))
        replaced = trusts.select(F.col("cik").alias("CIK")).distinct()
        kept = self.manifest().join(replaced.withColumn("dataset", F.explode(F.lit(list(frames)))),
                                    ["CIK", "dataset"], "left_anti")
        self.snapshots.commit(functools.reduce(DataFrame.unionByName, new, kept))

    def read(self, name: str, ordered: bool = False) -> DataFrame:
        """Current rows of one dataset over all trusts (CIK stays text).

        `ordered` adds the columns that define the panel order of the loan rows.
        """
        columns = self._stored(name).fieldNames()[:-1] if ordered else self.schemas[name].fieldNames()
        live = self.manifest().where(F.col("dataset") == name).select("CIK", "version")
        # At most one version per run that wrote to the store.
        versions = [r["version"] for r in live.select("version").distinct().collect()]
        if not versions:
            return self.spark.createDataFrame([], self._stored(name)).select(*columns)
        return self._scan(name, versions).join(live, ["CIK", "version"], "left_semi").select(*columns)


def panel_datasets(p: Pipeline) -> dict[str, DataFrame]:
    """The three per-trust datasets; loan rows carry their place in the panel order."""
    loans = p.loan_panel_full.join(Q.first_appearance(p.typed_loans), "loanID")
    return {"loan": loans, "prop": p.property_panel, "failed": S.published_failed(p.failed)}


def write_pools(p: Pipeline, store: PanelStore) -> None:
    """Replace the whole-pool datasets of every eligible trust, and of every trust the store held before."""
    loans = p.pool_loans.join(Q.first_appearance(p.pool_typed), "loanID")
    store.replace(every_trust(p, store), loan=loans, prop=p.pool_properties)


def releases(spark: SparkSession, inputs: Inputs, cutoff) -> tuple[Pipeline, Pipeline]:
    """The pipelines of an earlier release and of today's, which share one scan and one parse of the texts."""
    now, then = Pipeline(spark, inputs), Pipeline(spark, inputs.released_before(cutoff))
    now.text_flags = materialize(D.marker_flags(inputs.raw_texts))
    then.text_flags = now.text_flags.join(then.inputs.raw_listing.select("path"), "path", "left_semi")
    filings = A.filings_of(now.eligible).unionByName(A.filings_of(then.eligible)).distinct()
    with even_reads(spark):
        now.parsed_paths = then.parsed_paths = materialize(A.parse_texts(A.needed_texts(filings, inputs.raw_texts), now.dictionary))
    return then, now


def _out(spark: SparkSession, output_dir: str | None, job: str) -> str:
    if output_dir:
        return output_dir.rstrip("/")
    return f"{S.output_root(spark)}/trustpanel/{job}-{uuid.uuid4().hex[:12]}"


def every_trust(p: Pipeline, store: PanelStore) -> DataFrame:
    """Eligible trusts and those that the store holds."""
    return p.eligible_trusts().unionByName(store.manifest().select(F.col("CIK").alias("cik"))).distinct()


def write_panels(p: Pipeline, store: PanelStore) -> None:
    """Full build: every eligible trust, and every trust the store held before, is replaced."""
    store.replace(every_trust(p, store), **panel_datasets(p))


def consolidate_store(store: PanelStore, out: str) -> dict[str, DataFrame]:
    """All-trust loan (numbered in panel order), prop and failed datasets, from the per-trust ones alone.

    Each is written as a new version below `out`, so readers of an earlier one are not disturbed.
    """
    numbered = with_position(store.read("loan", ordered=True), Q.panel_order())
    loans = numbered.select(*store.schemas["loan"].fieldNames(), "position")
    written = {}
    for name, df in {"loan": loans, "prop": store.read("prop"), "failed": store.read("failed")}.items():
        versions = Snapshots(store.spark, f"{out}/{name}", df.schema)
        versions.commit(df)
        written[name] = versions.read()
    return written


def fingerprints(p: Pipeline) -> DataFrame:
    """Per trust, an order-independent digest of its eligible rows, their landed files and the dictionary."""
    files = p.inputs.raw_listing.select(F.col("path").alias("file_path"), "length", "modification_time")
    rows = p.eligible.join(files, "file_path", "left")
    h = F.xxhash64(F.lit(repr(p.dictionary)), *[F.col(c) for c in rows.columns]).cast("decimal(38,0)")
    return rows.groupBy("cik").agg(F.count(F.lit(1)).alias("n"), F.sum(h).cast("string").alias("digest"))


# ---------------------------------------------------------------- jobs


def run_all_stages(spark: SparkSession, tables: str, output_dir: str | None = None) -> DataFrame:
    """Run every stage in order, writing each output, and report each output's row count.

    A failing stage raises before any later stage writes.
    """
    out = _out(spark, output_dir, "run")
    p = Pipeline.from_folder(spark, tables)
    counts = []

    def written(path: str, fmt: str = "parquet", **opts) -> int:
        reader = spark.read.options(**opts)
        return (reader.parquet(path) if fmt == "parquet" else reader.csv(path)).count()

    abs_index = I.numbered(p.abs_index)
    S.write_index(abs_index, out, "abs_index")
    S.write_index(I.numbered(p.history_index), out, "history_index")
    counts += [("abs_index", written(f"{out}/abs_index.parquet")),
               ("history_index", written(f"{out}/history_index.parquet"))]
    S.write_index(I.numbered(p.cmbs_index), out, "cmbs_index")
    D.classification_summary(p.classification).write.mode("overwrite").parquet(f"{out}/classification_summary")
    counts.append(("cmbs_index", written(f"{out}/cmbs_index.parquet")))
    S.write_manifest(D.filing_fetch_plan(p.cmbs_index, p.inputs.raw_listing, p.base_url), out, "filing_manifest")
    counts.append(("fetch_manifest", written(f"{out}/filing_manifest.csv", "csv", header=True)))
    p.eligible.write.mode("overwrite").parquet(f"{out}/eligible")
    E.exclusion_report(p.degrees, p.completeness, p.cmbs_index).write.mode("overwrite").parquet(
        f"{out}/exclusion_report")
    E.scope_summary(p.eligible).write.mode("overwrite").parquet(f"{out}/scope_summary")
    counts.append(("eligible", written(f"{out}/eligible")))
    store = PanelStore.for_pipeline(p, f"{out}/trusts")
    write_panels(p, store)
    R.trust_parse_summary(p.eligible, p.failed, p.loan_panel, p.property_panel).write.mode("overwrite").parquet(
        f"{out}/trust_parse_summary")
    counts += [(n, df.count()) for n, df in consolidate_store(store, f"{out}/all").items()]
    return spark.createDataFrame(counts, "stage string, rows bigint")


def build_panels_resumable(spark: SparkSession, tables: str, output_dir: str | None = None, batches: int = 4,
                           stop_after: int | None = None) -> DataFrame:
    """Build the per-trust datasets in trust batches, skipping batches a stopped run finished.

    Trusts are split into batches by a hash of the filer id. A batch's trusts
    are replaced, then the batch is recorded as done; a restart with the same
    output folder redoes only unrecorded batches (replacing any partial
    output) and ends with the all-trust datasets. `stop_after` stops the run
    after that many batches, as an interruption would.
    """
    out = _out(spark, output_dir, "resumable")
    p = Pipeline.from_folder(spark, tables)
    store = PanelStore.for_pipeline(p, f"{out}/trusts")
    progress = f"{out}/progress"
    done = set()
    if exists(spark, progress):
        done = {r["batch"] for r in spark.read.schema("batch int").parquet(progress).collect()}
    finished = 0
    for b in range(batches):
        if b in done:
            continue
        if stop_after is not None and finished >= stop_after:
            raise StopRequested(f"stopped after {finished} batches")
        scope = every_trust(p, store).where(F.pmod(F.xxhash64("cik"), F.lit(batches)) == b)
        store.replace(scope, **panel_datasets(for_trusts(p, scope)))
        spark.createDataFrame([(b,)], "batch int").write.mode("append").parquet(progress)
        finished += 1
    return consolidate_store(store, f"{out}/all")["loan"]


def resume_after_stop(spark: SparkSession, tables: str, output_dir: str | None = None,
                      batches: int = 4) -> DataFrame:
    """Build (or finish building) the panels in `output_dir`; the all-trust loan dataset."""
    loans = build_panels_resumable(spark, tables, output_dir, batches)
    return loans.drop("position")


def build_with_state(p: Pipeline, out: str) -> DataFrame:
    """Full build that also records per-trust fingerprints for later refreshes."""
    store = PanelStore.for_pipeline(p, f"{out}/trusts")
    write_panels(p, store)
    Snapshots(p.spark, f"{out}/fingerprints", FINGERPRINT_SCHEMA).commit(fingerprints(p))
    return store.read("loan")


def refresh_panels(spark: SparkSession, inputs: Inputs, out: str) -> DataFrame:
    """Rebuild only the trusts whose eligible filings, landed files, gates or dictionary changed.

    A trust is affected when its fingerprint (over its eligible rows and their
    files) differs from the one recorded by the previous run, or when it
    appears or disappears. Affected trusts are replaced, including with
    nothing; the others are left as they are.
    """
    p = Pipeline(spark, inputs)
    store = PanelStore.for_pipeline(p, f"{out}/trusts")
    state = Snapshots(spark, f"{out}/fingerprints", FINGERPRINT_SCHEMA)
    new_fp = materialize(fingerprints(p))
    both = new_fp.alias("n").join(state.read().alias("o"), "cik", "full")
    affected = materialize(both.where(~F.col("n.digest").eqNullSafe(F.col("o.digest"))).select("cik").unionByName(
        store.manifest().select(F.col("CIK").alias("cik")).join(new_fp, "cik", "left_anti")).distinct())
    if not affected.isEmpty():
        store.replace(affected, **panel_datasets(for_trusts(p, affected)))
        state.commit(new_fp)
    return store.read("loan")


def upsert_loan_rows(spark: SparkSession, typed_state: DataFrame, panel: DataFrame, new_rows: DataFrame,
                     retired_rows: DataFrame, out: str) -> DataFrame:
    """Merge newly typed loan rows into a loan panel by loan and reporting period.

    `typed_state` holds every typed row the panel was built from (superseded
    and amount-rejected rows included, with their order columns);
    `retired_rows` are rows of that state no longer parsed (a filing that lost
    its eligibility or whose row changed). The loans touched by new or retired
    rows are re-checked from the merged rows; the others keep their panel rows.
    The merged panel and state are written to new folders, each committed as a
    whole, so readers see the old version or the new one.
    """
    cols = typed_state.columns
    merged = typed_state.exceptAll(retired_rows.select(*cols)).unionByName(new_rows.select(*cols))
    touched = new_rows.select("loanID").unionByName(retired_rows.select("loanID")).distinct()
    rows = merged.join(touched, "loanID", "left_semi")
    winners = Q.supersede(rows)
    rechecked = Q.consistent_rows(winners, Q.modal_amounts(winners)).select(*panel.columns)
    result = panel.join(touched, "loanID", "left_anti").select(*panel.columns).unionByName(rechecked)
    version = uuid.uuid4().hex[:12]
    result.write.parquet(f"{out}/loan_panel-{version}")
    merged.write.parquet(f"{out}/typed_state-{version}")
    return spark.read.schema(result.schema).parquet(f"{out}/loan_panel-{version}")


def fetch_until_complete(spark: SparkSession, inputs: Inputs, fetch, out: str,
                         base_url: str = C.DEFAULT_BASE_URL) -> DataFrame:
    """Plan, fetch and plan again until every needed filing has landed or a round lands nothing.

    Each round lists the latest asset reports needed for classification and
    the CMBS filings not landed yet, hands that manifest to `fetch` (which
    returns the landed files' listing rows and texts) and adds what landed.
    A round that lands nothing gives up on what is still pending. The panels
    are then built and written under `out`; the result is one row per round:
    files requested, files landed, and files still pending after the round.
    A file that comes again, as one that was empty, replaces its earlier copy.
    """
    listing, texts = inputs.raw_listing, inputs.raw_texts
    rounds = []
    for r in itertools.count(1):
        p = Pipeline(spark, Inputs(inputs.index_lines, listing, texts, inputs.data_dictionary))
        manifest = materialize(
            D.classification_fetch_plan(p.latest_abs, listing, base_url).select("url", "target_path")
            .unionByName(D.filing_fetch_plan(p.cmbs_index, listing, base_url).select("url", "target_path"))
            .distinct())
        requested = manifest.count()
        if requested == 0:
            rounds.append((r, 0, 0, 0))
            break
        got_listing, got_texts = fetch(manifest)
        new = materialize(got_listing.dropDuplicates(["path"]))
        landed = new.where(F.col("length") > 0).count()
        listing = materialize(listing.join(new.select("path"), "path", "left_anti").unionByName(new))
        texts = materialize(texts.join(new.select("path"), "path", "left_anti").unionByName(
            got_texts.join(new.select("path"), "path", "left_semi").dropDuplicates(["path"])))
        rounds.append((r, requested, landed, requested - landed))
        if landed == 0:
            break
    final = Pipeline(spark, Inputs(inputs.index_lines, listing, texts, inputs.data_dictionary))
    write_panels(final, PanelStore.for_pipeline(final, f"{out}/trusts"))
    return spark.createDataFrame(rounds, "round int, requested bigint, landed bigint, pending bigint")
