"""The filing-panel pipeline as one lazily built set of DataFrames.

Each stage is defined once, from the input tables, and reused by the later
stages and reports. Nothing runs until a result is asked for; the parsed asset
data is the one stage computed eagerly and shared, as parsing is the costly step.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from trustpanel.functions import constants as C
from trustpanel.operators import assets as A
from trustpanel.operators import deals as D
from trustpanel.operators import eligibility as E
from trustpanel.operators import graph as G
from trustpanel.operators import index as I
from trustpanel.operators import pools as P
from trustpanel.operators import quality as Q
from trustpanel.operators.analysis import observations
from trustpanel.operators.dictionary import Dictionary
from trustpanel.session import materialize
from trustpanel.sources.tables import Inputs
from trustpanel.sources.text_store import TextStore


class Pipeline:
    def __init__(self, spark: SparkSession, inputs: Inputs, keywords=C.AUTO_KEYWORDS,
                 markers=C.CMBS_MARKERS, base_url: str = C.DEFAULT_BASE_URL,
                 text_flags: DataFrame | None = None, parsed_paths: DataFrame | None = None,
                 trusts: DataFrame | None = None, index_rows: DataFrame | None = None,
                 saved_indexes: tuple[DataFrame, DataFrame] | None = None, text_store: TextStore | None = None):
        """`text_flags` and `parsed_paths` replace reading texts with results kept by
        earlier runs, `index_rows` reading the index lines; `trusts` (a cik column) limits
        the parse and panels to those trusts. `saved_indexes`, a CMBS and a history index,
        replace every stage up to them. With a `text_store`, texts are read from it, and
        only those of the filers that are needed."""
        self.spark = spark
        self.inputs = inputs
        self.text_flags = text_flags
        self.parsed_paths = parsed_paths
        self.trusts = trusts
        self.keywords = keywords
        self.markers = markers
        self.base_url = base_url
        self.text_store = text_store
        if index_rows is not None:
            self.index_rows = index_rows
        if saved_indexes is not None:
            self.cmbs_index, self.history_index = saved_indexes

    def texts_of(self, filers: DataFrame) -> DataFrame:
        """A table of texts that holds at least those of the filers in a cik column."""
        return self.inputs.raw_texts if self.text_store is None else self.text_store.read(filers).select("path", "text")

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, **kw) -> "Pipeline":
        return cls(spark, Inputs.from_folder(spark, folder), **kw)

    # ------------------------------------------------------------ index
    @cached_property
    def index_rows(self) -> DataFrame:
        return materialize(I.index_rows(self.spark, self.inputs.index_lines))

    @cached_property
    def abs_index(self) -> DataFrame:
        return I.abs_rows(self.index_rows)

    @cached_property
    def history_index(self) -> DataFrame:
        return I.history_rows(self.index_rows, self.abs_index)

    # ------------------------------------------------------------ deals
    @cached_property
    def abs_kept(self) -> DataFrame:
        return D.without_auto_names(self.abs_index, self.keywords)

    @cached_property
    def latest_abs(self) -> DataFrame:
        return D.latest_filing(self.abs_kept)

    @cached_property
    def classification(self) -> DataFrame:
        # A stage boundary: one small row per filer, so the texts are scanned once for all its uses.
        return materialize(D.classify(
            self.latest_abs, self.texts_of(self.latest_abs) if self.text_flags is None else None, self.markers, self.text_flags))

    @cached_property
    def cmbs_index(self) -> DataFrame:
        # A stage boundary: every later stage reads the CMBS index several times.
        return materialize(D.cmbs_rows(self.abs_kept, self.classification))

    # ------------------------------------------------------------ graph and gates
    @cached_property
    def edges_dated(self) -> DataFrame:
        return G.edges_with_dates(self.cmbs_index)

    @cached_property
    def edges(self) -> DataFrame:
        return self.edges_dated.select("cik_a", "cik_b", "shared_filings")

    @cached_property
    def degrees(self) -> DataFrame:
        # A stage boundary, as the completeness: one small row per filer, which several gates read.
        return materialize(G.depositor_degrees(self.edges, self.cmbs_index))

    @cached_property
    def completeness(self) -> DataFrame:
        return materialize(E.download_completeness(self.cmbs_index, self.degrees, self.inputs.raw_listing))

    @cached_property
    def prospectus(self) -> DataFrame:
        return E.prospectus_dates(self.history_index, self.completeness)

    @cached_property
    def eligible(self) -> DataFrame:
        # A stage boundary: the eligible filings drive the parse and every panel.
        return materialize(E.eligible_filings(self.cmbs_index, self.degrees, self.completeness, self.prospectus))

    # ------------------------------------------------------------ assets
    @cached_property
    def dictionary(self) -> Dictionary:
        return Dictionary.from_table(self.inputs.data_dictionary)

    @cached_property
    def eligible_in_scope(self) -> DataFrame:
        """Eligible rows of the trusts being built (all of them unless limited)."""
        if self.trusts is None:
            return self.eligible
        return self.eligible.join(self.trusts.select("cik").distinct(), "cik", "left_semi")

    @cached_property
    def parsed(self) -> A.ParsedFilings:
        texts = self.texts_of(self.eligible_in_scope) if self.parsed_paths is None else None
        return A.ParsedFilings(self.eligible_in_scope, texts, self.dictionary, self.parsed_paths)

    @cached_property
    def failed(self) -> DataFrame:
        return self.parsed.failed()

    @cached_property
    def typed_base(self) -> DataFrame:
        # Shared by the loan rows, the property rows and the reports over them.
        return materialize(self.parsed.typed_base())

    @cached_property
    def typed_loans(self) -> DataFrame:
        """Typed loan rows with their order columns and join keys."""
        return self.parsed.loan_rows(self.typed_base)

    @cached_property
    def typed_properties(self) -> DataFrame:
        return self.parsed.property_rows(self.typed_base)

    # ------------------------------------------------------------ quality control
    @cached_property
    def superseding(self) -> DataFrame:
        return Q.supersede(self.typed_loans)

    @cached_property
    def modes(self) -> DataFrame:
        return Q.modal_amounts(self.superseding)

    @cached_property
    def loan_panel_full(self) -> DataFrame:
        """Loan panel rows with their order columns."""
        # Shared by the panel output, the property alignment and the panel order.
        return materialize(Q.consistent_rows(self.superseding, self.modes))

    @cached_property
    def property_panel_full(self) -> DataFrame:
        return Q.aligned_properties(self.typed_properties, self.loan_panel_full)

    @cached_property
    def loan_panel(self) -> DataFrame:
        return A.loan_output(self.loan_panel_full, self.dictionary)

    @cached_property
    def property_panel(self) -> DataFrame:
        return A.property_output(self.property_panel_full, self.dictionary)

    @cached_property
    def observed(self) -> DataFrame:
        """Loan panel rows with the data of their property."""
        return materialize(observations(self.loan_panel_full, self.typed_properties, self.dictionary))

    # ------------------------------------------------------------ whole pools
    @cached_property
    def pool_assets(self) -> DataFrame:
        return P.pool_assets(self.parsed)

    @cached_property
    def pool_typed(self) -> DataFrame:
        return materialize(P.pool_loan_rows(self.parsed, self.pool_assets))

    @cached_property
    def pool_loans(self) -> DataFrame:
        """Loan panel rows of whole pools with their order columns."""
        return materialize(P.pool_loans(self.pool_typed))

    @cached_property
    def pool_properties(self) -> DataFrame:
        return P.pool_properties(self.pool_loans, self.pool_assets, self.dictionary)

    def typed_loan_output(self) -> DataFrame:
        return self.typed_loans.select(*self.dictionary.names("loan"), "source_file", "line_no", "asset_pos")

    def eligible_trusts(self) -> DataFrame:
        return self.eligible.select("cik").distinct()
