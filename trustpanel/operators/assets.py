"""Asset data of the filings: block extraction, XML parsing, failure reasons and typed rows.

Every filing's text is parsed once, on the executors that read it, with the
native XML reader; the parsed assets are then checked and flattened with
higher-order functions and explode, so no Python runs per row.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trustpanel.functions import columns as X
from trustpanel.functions import constants as C
from trustpanel.operators.dictionary import Dictionary, cast_value, number_or_null
from trustpanel.session import even_reads, materialize

CORRUPT = "_corrupt_record"
_OPEN, _CLOSE = C.ASSET_BLOCK_OPEN, C.ASSET_BLOCK_CLOSE


# ---------------------------------------------------------------- schema

def property_fields(d: Dictionary) -> list[str]:
    skip = set(C.PROPERTY_PROVENANCE) | {"assetNumber"}
    return [v for v in d.names("property") if v not in skip]


def asset_fields(d: Dictionary) -> list[str]:
    names = [v for v in d.names("loan") if v not in C.LOAN_PROVENANCE and v != "property"]
    for extra in ("assetNumber",) + C.LOAN_FIELDS + C.PROPERTY_COUNT_FIELDS:
        if extra not in names:
            names.append(extra)
    return names


def parse_schema(d: Dictionary) -> T.StructType:
    """Schema read from each asset block: every leaf as text, code fields repeated."""
    prop = T.StructType([T.StructField(v, T.StringType()) for v in property_fields(d)])
    asset = T.StructType(
        [T.StructField(v, T.ArrayType(T.StringType()) if v in C.CODE_FIELDS else T.StringType())
         for v in asset_fields(d)]
        + [T.StructField("property", T.ArrayType(prop))])
    return T.StructType([T.StructField("assets", T.ArrayType(asset)), T.StructField(CORRUPT, T.StringType())])


# ---------------------------------------------------------------- blocks

def cut_blocks(df: DataFrame, keep: list[str]) -> DataFrame:
    """The first asset block of each `text`: from the last open tag before the
    first close tag through that close tag, with its status, the number of open
    tags in the whole text and the block length.

    The text is split at its first close tag, and the part before it at its open tags.
    Fixed patterns skip through a text much faster than the functions that count its
    characters, and separate projections keep each step from being repeated.
    """
    closed = df.select(*keep, F.split("text", _CLOSE, 2).alias("_parts"), F.regexp_count("text", F.lit(_OPEN)).alias("_opens"))
    opened = closed.select(*keep, "_opens", F.when(F.size("_parts") == 2, F.split(F.col("_parts")[0], _OPEN)).alias("_heads"))
    step = opened.select(*keep, "_opens", F.when(F.size("_heads") > 1, F.concat(
        F.lit(_OPEN), F.element_at("_heads", -1), F.lit(_CLOSE))).alias("block"))
    return step.select(*keep, F.when(F.col("block").isNotNull(), F.lit("ok")).otherwise(F.lit("no_asset_block")).alias("status"),
                       F.coalesce("_opens", F.lit(0)).cast("bigint").alias("open_tags"),
                       F.length("block").cast("bigint").alias("block_length"), "block")


def filings_of(eligible: DataFrame) -> DataFrame:
    """Distinct filings of the eligible rows, with where their text is."""
    return eligible.select("cik", "accession_number", "file_path").distinct()


# Filings whose paths are broadcast to leave other texts unread: about 100 MB.
MOST_PATHS = 1_000_000


def needed_texts(filings: DataFrame, texts: DataFrame) -> DataFrame:
    """The texts of the given filings, without moving a text.

    Their paths are broadcast if they are few enough. If not, all texts come back: each is
    worked on where it is read, and the later join with the filings leaves out the rest.
    """
    if filings.count() > MOST_PATHS:
        return texts
    return texts.join(F.broadcast(filings.select(F.col("file_path").alias("path")).distinct()), "path", "left_semi")


def filing_blocks(eligible: DataFrame, texts: DataFrame) -> DataFrame:
    """Per eligible filing with a text row, its asset block and block status."""
    filings = filings_of(eligible)
    return cut_blocks(needed_texts(filings, texts), ["path"]).join(filings.withColumnRenamed("file_path", "path"), "path").drop("path")


def spread(df: DataFrame, source: DataFrame) -> DataFrame:
    """Spread rows over all cores when their source is read by fewer tasks than there are cores.

    Parsing is CPU-bound per block. A large text table is read by many tasks
    and is left in place; a table stored in a few row groups would otherwise
    be parsed by a few cores, so its blocks are redistributed.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if source.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def missing_texts(filings: DataFrame, found: DataFrame) -> DataFrame:
    """Filings whose text row is absent, as failed block lookups."""
    return filings.join(found.select("cik", "accession_number"), ["cik", "accession_number"], "left_anti").select(
        "cik", "accession_number", F.lit("no_asset_block").alias("status"), F.lit(0).cast("bigint").alias("open_tags"),
        F.lit(None).cast("bigint").alias("block_length"))


def asset_blocks(eligible: DataFrame, texts: DataFrame) -> DataFrame:
    found = filing_blocks(eligible, texts).drop("block")
    return found.unionByName(missing_texts(filings_of(eligible), found))


def known_names(d: Dictionary) -> list[str]:
    """Names of the elements that the reader looks for."""
    return sorted({"assets", "property", *asset_fields(d), *property_fields(d)})


def one_of(names: list[str]) -> str:
    """A pattern for any of the names that reads each letter of a text once."""
    tails: dict[str, list[str]] = {}
    for name in sorted(names, reverse=True):
        tails.setdefault(name[:1], []).append(name[1:])
    options = [re.escape(first) + one_of(rest) if first else "" for first, rest in tails.items()]
    return options[0] if len(options) == 1 else f"(?:{'|'.join(options)})"


def unusual_tags(block: Column, d: Dictionary) -> Column:
    """The block's different opening tags without their brackets, the root's first; plain tags
    of known elements are left out.

    Nearly all tags are plain, so this is short, and the tests of names and prefixes look at it
    instead of the block.
    """
    return F.array_distinct(F.regexp_extract_all(block, F.lit(f"<(?![/!?]|{one_of(known_names(d))}>)([^<>]++)>"), F.lit(1)))


def with_exact_names(block: Column, tags: Column, d: Dictionary) -> Column:
    """The block with elements renamed whose names equal a known name only without regard to case.

    XML names are case-sensitive, but the reader matches them as the session matches columns.
    """
    names = known_names(d)
    known = "|".join(map(re.escape, names))
    name = lambda tag: F.regexp_extract(tag, r"^[^\s/]+", 0)
    other_case = lambda tag: F.lower(name(tag)).isin([n.lower() for n in names]) & ~name(tag).isin(names)
    return F.when(F.exists(tags, other_case),
                  F.regexp_replace(block, rf"<(/?)(?!(?:{known})[\s/>])((?i:{known})[\s/>])", "<$1_$2")).otherwise(block)


def _without_values(tag: Column) -> Column:
    return F.regexp_replace(tag, "\"[^\"]*\"|'[^']*'", "")


def _prefixes(tag: Column) -> Column:
    return F.regexp_extract_all(tag, F.lit(r"(?:^/?|\s)([^\s:=/]+):"), F.lit(1))


def _declared(tag: Column) -> Column:
    """Prefixes that a tag without its attribute values declares."""
    return F.regexp_extract_all(tag, F.lit(r"\sxmlns:([^\s=/]+)"), F.lit(1))


_OWN_PREFIXES = ["xml", "xmlns"]


def has_unbound_prefix(block: Column, tags: Column) -> Column:
    """Whether a tag uses a namespace prefix that neither it nor an element around it declares.

    The reader does not check namespaces. Most blocks use none but their root's; the others
    are read tag by tag, in order, with the declarations of all open elements.
    """
    root = _declared(_without_values(F.get(tags, 0)))
    used = F.flatten(F.transform(F.filter(tags, lambda t: t.contains(":")), lambda t: _prefixes(_without_values(t))))
    return F.when(F.size(F.array_except(used, F.concat(root, F.lit(_OWN_PREFIXES)))) > 0, _unbound_in_order(block)).otherwise(False)


def _unbound_in_order(block: Column) -> Column:
    # Comments and CDATA sections match as a whole and give an empty tag.
    every = F.regexp_extract_all(block, F.lit(r"(?s)<!--.*?-->|<!\[CDATA\[.*?\]\]>|<([^<>!?][^<>]*+)>"), F.lit(1))
    nothing = F.struct(F.lit(False).alias("unbound"), F.array().cast("array<array<string>>").alias("open"))

    def read(state: Column, tag: Column) -> Column:
        around, closing = state["open"], tag.startswith("/")
        scope = F.when(closing, around).otherwise(F.concat(F.array(_declared(tag)), around))
        known = F.concat(F.flatten(scope), F.lit(_OWN_PREFIXES))
        left = (F.when(tag.endswith("/"), around).when(closing, F.slice(around, 2, F.greatest(F.size(around) - 1, F.lit(0)))).otherwise(scope))
        return F.struct((state["unbound"] | (F.size(F.array_except(_prefixes(tag), known)) > 0)).alias("unbound"), left.alias("open"))

    tags = F.transform(F.filter(every, lambda t: t != ""), _without_values)
    return F.aggregate(tags, nothing, read, lambda state: state["unbound"])


def parse_blocks(blocks: DataFrame, d: Dictionary, keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse each ok block with the dictionary schema; malformed XML is flagged, not raised.

    `keep` names further columns of `blocks` to hand on.
    """
    own = ["cik", "accession_number", "status", "open_tags", "block_length", *keep]
    tagged = blocks.select(*own, "block", unusual_tags(F.col("block"), d).alias("_tags"))
    parsed = F.from_xml(with_exact_names(F.col("block"), F.col("_tags"), d), parse_schema(d),
                        {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT})
    out = tagged.select(*own, F.when(F.col("status") == "ok", parsed).alias("doc"),
                        has_unbound_prefix(F.col("block"), F.col("_tags")).alias("unbound"))
    malformed = (F.col("status") == "ok") & (
        F.col("doc").isNull() | F.col(f"doc.{CORRUPT}").isNotNull() | F.col("unbound"))
    return out.select(*own, malformed.alias("malformed"), F.when(~malformed, F.col("doc.assets")).alias("assets"))


# ---------------------------------------------------------------- per-asset tests

def _present(c: Column) -> Column:
    return c.isNotNull()


def _nonblank(c: Column) -> Column:
    return c.isNotNull() & (F.trim(c) != "")


def source_text(c: Column) -> Column:
    """The trimmed text that a value is typed from; null if there is none."""
    return F.when(_nonblank(c), F.trim(c))


def is_loan(a: Column) -> Column:
    loan_field = None
    for f in C.LOAN_FIELDS:
        t = _present(a[f])
        loan_field = t if loan_field is None else loan_field | t
    return a["property"].isNotNull() & loan_field


def first_count_text(a: Column) -> Column:
    return F.coalesce(*[F.when(_nonblank(a[f]), F.trim(a[f])) for f in C.PROPERTY_COUNT_FIELDS])


def property_count(a: Column) -> Column:
    first = first_count_text(a)
    return (F.when(first.isNull(), F.coalesce(F.size(a["property"]), F.lit(0)).cast("bigint"))
            .when(X.is_int_text(first), first.try_cast("bigint")))


def asset_number(a: Column) -> Column:
    return F.when(_nonblank(a["assetNumber"]), F.trim(a["assetNumber"]))


def is_kept(a: Column) -> Column:
    """Whether an asset is a single-property loan; never null. A count that is no integer
    is not one property, and a missing number holds no '.' or '-'."""
    n = F.coalesce(asset_number(a), F.lit(""))
    return is_loan(a) & F.coalesce(property_count(a) == 1, F.lit(False)) & ~n.contains(".") & ~n.contains("-")


def _bad_number(c: Column, kind: str) -> Column:
    ok = X.is_int_text(F.trim(c)) if kind == "int" else X.is_float_text(F.trim(c))
    return _nonblank(c) & ~ok


def has_bad_numeric(a: Column, d: Dictionary) -> Column:
    asset_names = set(asset_fields(d))
    prop_names = set(property_fields(d))
    checks = [_bad_number(a[v], t) for v, t in d.loan
              if t in ("float", "int") and v in asset_names and v not in C.CODE_FIELDS]
    first_prop = F.get(a["property"], 0)
    checks += [_bad_number(first_prop[v], t) for v, t in d.property if t in ("float", "int") and v in prop_names]
    out = F.lit(False)
    for c in checks:
        out = out | F.coalesce(c, F.lit(False))
    return out


def failure_reason(d: Dictionary) -> Column:
    """First reason, in the fixed order, that makes a filing unusable; null if none."""
    assets = F.col("assets")
    return (F.when(F.col("status") != "ok", F.lit("no_asset_block"))
            .when(F.col("malformed"), F.lit("malformed_xml"))
            .when(assets.isNull() | (F.size(assets) == 0), F.lit("no_assets"))
            .when(F.exists(assets, lambda a: is_loan(a) & asset_number(a).isNull()), F.lit("missing_asset_number"))
            .when(F.exists(assets, lambda a: is_loan(a) & first_count_text(a).isNotNull()
                           & ~X.is_int_text(first_count_text(a))), F.lit("bad_property_count"))
            .when(F.exists(assets, lambda a: is_kept(a) & has_bad_numeric(a, d)),
                  F.lit("bad_numeric")))


def parse_texts(texts: DataFrame, d: Dictionary) -> DataFrame:
    """Parse every text of a (path, text) table: block, status and failure reason per path."""
    blocks = cut_blocks(texts.select(F.col("path").alias("cik"), F.lit(None).cast("string").alias(
        "accession_number"), "text"), ["cik", "accession_number"])
    parsed = parse_blocks(spread(blocks, texts), d).withColumn("reason", failure_reason(d))
    return parsed.withColumnRenamed("cik", "path").drop("accession_number")


def element_counts(blocks: DataFrame, d: Dictionary) -> DataFrame:
    """(name, assets): how many kept assets of usable filings have a child element of each name.

    The names are read beside the dictionary's fields where the block is, so the texts
    are scanned once and only counts are shuffled. Prefixes are left out of the names.
    """
    children = F.from_xml(with_exact_names(F.col("block"), unusual_tags(F.col("block"), d), d), "assets array<map<string,string>>",
                          {"mode": "PERMISSIVE", "excludeAttribute": "true"})
    parsed = parse_blocks(blocks.withColumn("children", children["assets"]), d, ("children",))
    # A filter on the reason would be moved below the parse and repeat it.
    usable = F.when(failure_reason(d).isNull(), F.arrays_zip("assets", "children"))
    both = parsed.select(F.explode(usable).alias("both"))
    kept = both.where(is_kept(F.col("both.assets")))
    # Names that `with_exact_names` has marked get their own spelling back.
    known = "|".join(map(re.escape, known_names(d)))
    own = lambda n: F.regexp_replace(F.regexp_replace(n, "^[^:]*:", ""), f"^_(?!(?:{known})$)(?=(?i:{known})$)", "")
    names = kept.select(F.explode(F.array_distinct(F.transform(F.map_keys("both.children"), own))).alias("name"))
    return names.where(F.col("name") != "property").groupBy("name").agg(F.count(F.lit(1)).alias("assets"))


class ParsedFilings:
    """Parsed asset data of the eligible filings, computed once and shared.

    Parsed results may be given per text path (`parsed_paths`, from
    `parse_texts`), as streaming and incremental runs keep them between runs;
    otherwise the eligible filings' texts are read and parsed here.
    """

    def __init__(self, eligible: DataFrame, texts: DataFrame | None, d: Dictionary,
                 parsed_paths: DataFrame | None = None):
        self.eligible = eligible
        self.dictionary = d
        filings = filings_of(eligible)
        with even_reads(eligible.sparkSession):
            if parsed_paths is None:
                # Parsed where they are read, so that the join moves no text.
                parsed_paths = parse_texts(needed_texts(filings, texts), d)
            # Only these columns, so that no text is read again to count its tags and characters.
            found = materialize(filings.join(parsed_paths.withColumnRenamed("path", "file_path"), "file_path").select(
                "cik", "accession_number", "status", "malformed", "assets", "reason"))
        missing = missing_texts(filings_of(eligible), found).select(
            "cik", "accession_number", "status", F.lit(False).alias("malformed"),
            F.lit(None).cast(found.schema["assets"].dataType).alias("assets"), F.lit("no_asset_block").alias("reason"))
        self.filings = found.unionByName(missing)

    def failed(self) -> DataFrame:
        """Eligible rows of failed filings with their reason."""
        reasons = self.filings.where(F.col("reason").isNotNull()).select("cik", "accession_number", "reason")
        return self.eligible.join(reasons, ["cik", "accession_number"]).select(
            "form_type", "company_name", "cik", "date_filed", "file_name", "accession_number", "file_path",
            F.lit(True).alias("downloaded"), "prospectus_date", "reason", "source_file", "line_no")

    def records(self) -> DataFrame:
        """One row per asset element of each well-formed ok block, with its loan tests."""
        ok = self.filings.where((F.col("status") == "ok") & ~F.col("malformed"))
        exploded = ok.select("cik", "accession_number", "reason",
                             F.posexplode("assets").alias("asset_pos", "asset"))
        a = F.col("asset")
        return exploded.select("cik", "accession_number", "reason", F.col("asset_pos").cast("int").alias("asset_pos"),
                               asset_number(a).alias("assetNumber"), is_loan(a).alias("is_loan"),
                               property_count(a).alias("property_count"), is_kept(a).alias("kept"), "asset")

    def asset_records(self) -> DataFrame:
        return self.records().select("cik", "accession_number", "asset_pos", "assetNumber", "is_loan",
                                     "property_count", "kept")

    def kept_assets(self) -> DataFrame:
        """Kept assets of filings that did not fail."""
        return self.records().where(F.col("reason").isNull() & F.col("kept"))

    def typed_base(self) -> DataFrame:
        """Kept assets joined to their eligible rows (a filing listed twice gives two rows)."""
        rows = self.eligible.select("cik", "accession_number", "form_type", "date_filed", "prospectus_date",
                                    "trust_name", "source_file", "line_no")
        return self.kept_assets().join(rows, ["cik", "accession_number"]).withColumn(
            "_loan_id", X.loan_id("cik", "assetNumber"))

    def _provenance(self) -> dict[str, Column]:
        return {
            "CIK": F.col("cik"), "trustName": F.col("trust_name"), "prospectusDate": F.col("prospectus_date"),
            "formType": F.col("form_type"), "dateFiled": F.col("date_filed"),
            "accessionNumber": F.col("accession_number"), "loanID": F.col("_loan_id"),
            "assetNumber": F.col("assetNumber"),
        }

    def loan_rows(self, base: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
        """Typed loan rows: dictionary columns, then source_file, line_no, asset_pos, the join
        keys and the columns of `base` that `keep` names."""
        a = F.col("asset")
        prov = self._provenance()
        cols = []
        for v, t in self.dictionary.loan:
            if v in prov:
                c = prov[v]
            elif v in C.CODE_FIELDS:
                c = X.join_codes(a[v])
            else:
                c = number_or_null(source_text(a[v]), t)
            cols.append(c.alias(v))
        return base.select(*cols, "source_file", "line_no", "asset_pos",
                           F.col("_loan_id").alias("_key_loan"), F.col("accession_number").alias("_key_acc"), *keep)

    def property_rows(self, base: DataFrame) -> DataFrame:
        """One property row per typed loan row, from the asset's first property."""
        p = F.get(F.col("asset")["property"], 0)
        prov = {**self._provenance(), "propertyID": F.col("_loan_id")}
        cols = []
        for v, t in self.dictionary.property:
            c = prov[v] if v in prov else cast_value(source_text(p[v]), t)
            cols.append(c.alias(v))
        return base.select(*cols, "source_file", "line_no", "asset_pos",
                           F.col("_loan_id").alias("_key_loan"), F.col("accession_number").alias("_key_acc"))


def loan_output(rows: DataFrame, d: Dictionary) -> DataFrame:
    return rows.select(*d.names("loan"))


def property_output(rows: DataFrame, d: Dictionary) -> DataFrame:
    return rows.select(*d.names("property"))
