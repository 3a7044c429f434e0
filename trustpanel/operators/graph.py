"""The co-filing graph: filers joined by the filings they are listed on together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trustpanel.functions import columns as X
from trustpanel.operators.components import components
from trustpanel.session import materialize


def filer_filings(cmbs: DataFrame) -> DataFrame:
    """Distinct (accession, filer) pairs with the filing's date range under that filer."""
    return (cmbs.where(F.col("cik").isNotNull() & F.col("accession_number").isNotNull())
            .groupBy("accession_number", "cik")
            .agg(F.min("date_filed").alias("first_date"), F.max("date_filed").alias("last_date")))


def shared_filings(cmbs: DataFrame) -> DataFrame:
    """One row per co-filed accession and pair of its filers (cik_a < cik_b).

    The self-join is on the accession number, so the pairs of one filing are
    built in one task; a filing lists a handful of co-filers (a trust and its
    depositors), which bounds that work.
    """
    pairs = filer_filings(cmbs)
    multi = (pairs.groupBy("accession_number").agg(F.count(F.lit(1)).alias("filers"))
             .where(F.col("filers") > 1).select("accession_number"))
    shared = pairs.join(multi, "accession_number", "left_semi")
    a, b = shared.alias("a"), shared.alias("b")
    return a.join(b, (F.col("a.accession_number") == F.col("b.accession_number"))
                  & (F.col("a.cik") < F.col("b.cik"))).select(
        F.col("a.accession_number").alias("accession_number"),
        F.col("a.cik").alias("cik_a"), F.col("b.cik").alias("cik_b"),
        F.least("a.first_date", "b.first_date").alias("first_date"),
        F.greatest("a.last_date", "b.last_date").alias("last_date"))


def edges_with_dates(cmbs: DataFrame) -> DataFrame:
    return shared_filings(cmbs).groupBy("cik_a", "cik_b").agg(
        F.count(F.lit(1)).alias("shared_filings"),
        F.min("first_date").alias("first_shared"), F.max("last_date").alias("last_shared"))


def cofiling_edges(cmbs: DataFrame) -> DataFrame:
    return edges_with_dates(cmbs).select("cik_a", "cik_b", "shared_filings")


def both_directions(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("cik_a").alias("src"), F.col("cik_b").alias("dst")).unionByName(
        edges.select(F.col("cik_b").alias("src"), F.col("cik_a").alias("dst")))


def latest_names(cmbs: DataFrame) -> DataFrame:
    """The company name on each filer's last row in filing order."""
    return cmbs.groupBy("cik").agg(F.max_by("company_name", X.filing_order()).alias("company_name"))


def depositor_degrees(edges: DataFrame, cmbs: DataFrame) -> DataFrame:
    """Distinct partners per filer; more than one marks a depositor."""
    degree = both_directions(edges).groupBy(F.col("src").alias("cik")).agg(
        F.countDistinct("dst").alias("num_edges"))
    return degree.join(latest_names(cmbs), "cik", "left").select(
        "cik", "company_name", "num_edges", (F.col("num_edges") > 1).alias("is_depositor"))


def depositor_trust_map(edges_dated: DataFrame, degrees: DataFrame) -> DataFrame:
    """Each depositor with every filer it co-filed with."""
    directed = edges_dated.select(
        F.col("cik_a").alias("depositor_cik"), F.col("cik_b").alias("partner_cik"),
        "shared_filings", "first_shared", "last_shared").unionByName(edges_dated.select(
            F.col("cik_b").alias("depositor_cik"), F.col("cik_a").alias("partner_cik"),
            "shared_filings", "first_shared", "last_shared"))
    flags = degrees.select("cik", "is_depositor")
    deps = flags.where("is_depositor").select(F.col("cik").alias("depositor_cik"))
    partner = flags.select(F.col("cik").alias("partner_cik"), F.col("is_depositor").alias("partner_is_depositor"))
    return directed.join(deps, "depositor_cik", "left_semi").join(partner, "partner_cik", "left").select(
        "depositor_cik", "partner_cik", "shared_filings", "first_shared", "last_shared",
        F.coalesce("partner_is_depositor", F.lit(False)).alias("partner_is_depositor"))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node of its connected component."""
    found = components(both_directions(edges), "src", "dst")
    labels = materialize(nodes.select("cik").distinct().join(found, F.col("cik") == F.col("node"), "left").select(
        "cik", F.coalesce("component", "cik").alias("label")))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select("cik", F.col("label").alias("component"), "component_size")
