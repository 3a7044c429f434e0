"""Fuzzy passages that documents share, found by chaining common seeds.

1. A seed is two runs of 3 words with up to 2 words between them. So two texts have three
   seeds in common around every single word that is changed, added or left out, if 4 equal
   words stand on both sides. A seed's own hash decides whether it is kept, one in six is,
   so both texts keep the same ones.
2. A seed found in several documents ties each of them to an earlier one. A task ties the
   documents it reads itself and hands on the first of them, so that a seed of very many
   documents is never gathered. Ties grow with the texts, not with the pairs of documents.
3. The ties of two documents are chained: the best ordered run under a cost for gaps,
   found with a Fenwick tree of running maxima.
4. The words around each chain are aligned in both texts, allowing small edits, which
   gives the passage's exact ends. Stretches that a longer edit parts are joined while
   enough of the whole agrees.
5. The earlier document with a seed may hold only parts of a passage that another one has
   whole. For that, every text also gives anchors: half as long as the shortest passage,
   and so chosen that every run of that length holds one. Where an anchor stands in
   earlier documents but no passage was found, whole runs of words are looked up instead,
   and tie it to a document that has the run.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trustpanel.session import materialize

from .id_filter import likely_rows, may_occur, remainders
from .words import LOWER, Words, chunks, lean, mix, running, whole_groups

MIN_WORDS = 50
# Words of half a seed and of both halves, and most words between the halves.
HALF_SEED, SEED_WORDS, MAX_GAP = 3, 6, 2
# One seed in so many is kept.
ONE_IN = 6
# Bits of the filter for anchors: 16 MB.
ANCHOR_BITS = 1 << 27
# Seeds that a task combines at once.
COMBINED = 1 << 18
# A chain pays this share of a word for each word that a gap spans, so seeds up to 60 words
# apart belong together.
GAP_COST = 0.05
# Ties of one diagonal are chained once in THIN words.
THIN = 16
# Words read beyond a chain's ends, and the grid that rounds what is read.
MARGIN, GRID = 64, 64
# An edit of at most EDIT words has to be followed by RESUME equal ones.
EDIT, RESUME = 4, 4
# Words that an edit takes in each text, smaller edits first.
EDITS = [step for size in range(1, EDIT + 1)
         for step in ((size, size), *((size, k) for k in range(size)), *((k, size) for k in range(size)))]
MIN_SHARE = 0.8

PASSAGES = ("doc_id long, start_word int, end_word int, source_doc_id long, source_start int, source_end int, "
            "n_equal int")


def seeds(w: Words) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of the kept seeds of several texts."""
    first, half = w.grams(HALF_SEED)
    found = []
    for step in range(HALF_SEED, HALF_SEED + MAX_GAP + 1):
        value = mix(half[:-step] * np.uint64(SEED_WORDS + 1) + half[step:])
        kept = np.flatnonzero((value % np.uint64(ONE_IN) == 0) & (w.text[first[:-step]] == w.text[first[step:]]))
        found.append((first[kept], value[kept]))
    return tuple(map(np.concatenate, zip(*found)))


def anchors(w: Words, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of n-grams of half of `min_words` words, of which every run of
    `min_words` words holds one: the smallest hash of each run's n-grams."""
    size = min_words // 2
    first, value = w.grams(size)
    around = min_words - size + 1
    if len(value) < around:
        return first[:0], value[:0]
    chosen = np.unique(np.lib.stride_tricks.sliding_window_view(value, around).argmin(axis=1) + np.arange(len(value) - around + 1))
    return first[chosen], value[chosen]


def earlier(key: np.ndarray, doc: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows whose key a smaller document has too, and for each the key's first row by document and place."""
    order = np.argsort(key)
    same = np.diff(key[order]) == 0
    # Most keys occur once.
    several = order[np.r_[False, same] | np.r_[same, False]] if len(key) else order
    several = several[np.lexsort((place[several], doc[several], key[several]))]
    start = np.flatnonzero(np.r_[True, np.diff(key[several]) != 0]) if len(several) else several
    first = several[np.repeat(start, np.diff(np.r_[start, len(several)]))]
    tied = doc[several] != doc[first]
    return several[tied], first[tied]


TIES = "key long, doc_id long, place int, source long, source_place int"


def ties(docs: DataFrame, find: Callable[[Words], tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """Places of what `find` finds in several documents: doc_id, source, place, source_place.

    Each document but the first that has a hash is tied to an earlier one that has it.
    """
    names = [f.split()[0] for f in TIES.split(", ")]

    def combined(held: list[tuple]) -> pa.RecordBatch:
        key, doc, place = map(np.concatenate, zip(*held))
        tied, first = earlier(key, doc, place)
        alone, source = np.ones(len(key), bool), np.arange(len(key))
        alone[tied], source[tied] = False, first
        # Ties need no partner any more and are spread evenly.
        key[tied] = mix(key[tied] + doc[tied].view(np.uint64) + place[tied].astype(np.uint64) * np.uint64(3))
        place = place.astype(np.int32)
        return pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(doc), pa.array(place),
                                           pa.array(doc[source], mask=alone), pa.array(place[source], mask=alone)], names)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0
        for batch in batches:
            for part in chunks(batch):
                w = Words(part["text"], LOWER)
                first, value = find(w)
                text = w.text[first]
                held.append((value, part["doc_id"].to_numpy()[text], first - w.first[text]))
                count += len(first)
                if count > COMBINED:
                    yield combined(held)
                    held, count = [], 0
        if held:
            yield combined(held)

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "key"):
            key, doc, place = (c.to_numpy() for c in table.filter(pc.is_null(table["source"])).columns[:3])
            tied, first = earlier(key, doc, place)
            given = table.filter(pc.is_valid(table["source"])).select(["doc_id", "source", "place", "source_place"])
            yield from given.to_batches()
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (doc[tied], doc[first], place[tied], place[first])], given.column_names)

    return docs.where("doc_id is not null").mapInArrow(lean(read), TIES).repartition("key").sortWithinPartitions("key") \
        .mapInArrow(lean(meet), "doc_id long, source long, place int, source_place int")


def chain(places: np.ndarray, source_places: np.ndarray) -> list[list[int]]:
    """Split ties, sorted by place, into the best chains; each a list of tie numbers."""
    n = len(places)
    ranks = np.unique(source_places, return_inverse=True)[1].tolist()
    x, y = places.tolist(), source_places.tolist()
    tree: list[tuple[float, int]] = [(0.0, -1)] * (n + 1)
    score, before = [0.0] * n, [-1] * n
    pending: list[int] = []
    for i in range(n):
        # Ties at the same place cannot follow each other, so they enter together.
        if pending and x[pending[0]] != x[i]:
            for j in pending:
                entry = (score[j] + GAP_COST * (x[j] + y[j]), j)
                at = ranks[j] + 1
                while at <= n:
                    if tree[at] < entry:
                        tree[at] = entry
                    at += at & -at
            pending = []
        best, at = (0.0, -1), ranks[i]
        while at:
            if tree[at] > best:
                best = tree[at]
            at -= at & -at
        gain = best[0] - GAP_COST * (x[i] + y[i])
        score[i] = SEED_WORDS
        if best[1] >= 0 and gain > 0:
            score[i] += gain
            before[i] = best[1]
        pending.append(i)
    used, out = [False] * n, []
    for i in sorted(range(n), key=score.__getitem__, reverse=True):
        path = []
        while i >= 0 and not used[i]:
            used[i] = True
            path.append(i)
            i = before[i]
        if path:
            out.append(path[::-1])
    return out


def leading(found: list[list[int]]) -> list[int]:
    """Numbers of the chains of one document that lead somewhere where others do not.

    Copies of one passage in several sources give a chain each. Of those, one that has no
    more ties than another chain around all its places would only find the same words again.
    """
    best: dict[int, int] = {}
    kept = []
    for i in sorted(range(len(found)), key=lambda i: -len(found[i])):
        places = np.array(found[i])
        cells = np.arange(places[0] // THIN, places[-1] // THIN + 1)
        near = (np.searchsorted(places, cells * THIN + THIN + MIN_WORDS) - np.searchsorted(places, cells * THIN - MIN_WORDS)).tolist()
        if any(best.get(c, 0) < n for c, n in zip(cells.tolist(), near)):
            kept.append(i)
            low = places[0] // THIN - MIN_WORDS // THIN
            for c in range(low, places[-1] // THIN + MIN_WORDS // THIN + 1):
                n = near[min(max(c - int(cells[0]), 0), len(near) - 1)]
                best[c] = max(best.get(c, 0), n)
    return kept


def chains(tied: DataFrame) -> DataFrame:
    """The chains of each pair of documents, with the word ranges to read around them."""
    low = lambda p: max(0, p - MARGIN) // GRID * GRID
    high = lambda p: -(-(p + SEED_WORDS + MARGIN) // GRID) * GRID

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "doc_id"):
            doc, source, x, y = (table[c].to_numpy() for c in ("doc_id", "source", "place", "source_place"))
            # Of the ties that lie close together on one diagonal, the first leads to the rest.
            pair = np.cumsum(np.r_[0, (doc[1:] != doc[:-1]) | (source[1:] != source[:-1])])
            order = np.lexsort((x, y - x, pair))
            cell = np.stack([pair, y - x, x // THIN])[:, order]
            kept = np.sort(order[np.r_[True, (cell[:, 1:] != cell[:, :-1]).any(axis=0)]])
            doc, source, x, y = doc[kept], source[kept], x[kept], y[kept]
            borders = np.flatnonzero(np.r_[True, (doc[1:] != doc[:-1]) | (source[1:] != source[:-1]), True])
            rows = []
            for a, b in zip(borders[:-1].tolist(), borders[1:].tolist()):
                for path in chain(x[a:b], y[a:b]) if b - a > 1 else [[0]]:
                    p, q = x[a:b][path].tolist(), y[a:b][path].tolist()
                    rows.append((int(doc[a]), low(p[0]), high(p[-1]), int(source[a]), low(q[0]), high(q[-1]), p, q))
            of_doc: dict[int, list[int]] = {}
            for i, r in enumerate(rows):
                of_doc.setdefault(r[0], []).append(i)
            rows = [rows[of[i]] for of in of_doc.values() for i in leading([rows[i][6] for i in of])]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (
                    pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.int32(), pa.list_(pa.int32()), pa.list_(pa.int32())))],
                    ["doc_id", "low", "high", "source", "source_low", "source_high", "places", "source_places"])

    return tied.repartition("doc_id").sortWithinPartitions("doc_id", "source", "place", "source_place").mapInArrow(
        lean(run), "doc_id long, low int, high int, source long, source_low int, source_high int, places array<int>, source_places array<int>")


def word_ranges(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """32-bit hashes of the words in the wanted ranges: doc_id, low, high, words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                w = Words(part["text"], LOWER)
                short = (w.hash >> np.uint64(32)).astype(np.uint32)
                rows = [(doc, r["low"], r["high"], short[a:b][r["low"]:r["high"]].tobytes())
                        for doc, ranges, a, b in zip(part["doc_id"].to_pylist(), part["ranges"].to_pylist(), w.first[:-1], w.first[1:]) for r in ranges]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int32(), pa.binary()))],
                                                 ["doc_id", "low", "high", "words"])

    # The grid keeps the distinct ranges of one document few, however many ask for them.
    ranges = wanted.groupBy("doc_id").agg(F.collect_set(F.struct("low", "high")).alias("ranges"))
    return likely_rows(docs, wanted).join(ranges, "doc_id").select("doc_id", "text", "ranges").mapInArrow(lean(run), "doc_id long, low int, high int, words binary")


def extend(a: np.ndarray, b: np.ndarray) -> tuple[int, int, int]:
    """How far two word sequences agree from their start, over small edits: the length
    in each, and the number of equal words."""
    i = j = equal = 0
    while True:
        n, run = min(len(a) - i, len(b) - j), 0
        while run < n:
            differ = a[i + run:i + min(n, run + 256)] != b[j + run:j + min(n, run + 256)]
            if differ.any():
                run += int(differ.argmax())
                break
            run += len(differ)
        i, j, equal = i + run, j + run, equal + run
        if run == n:
            return i, j, equal
        near_a, near_b = (x[at:at + EDIT + RESUME].tobytes() for x, at in ((a, i), (b, j)))
        size = a.itemsize
        step = next(((s, t) for s, t in EDITS if len(near_a) >= size * (s + RESUME) and len(near_b) >= size * (t + RESUME)
                     and near_a[size * s:size * (s + RESUME)] == near_b[size * t:size * (t + RESUME)]), None)
        if not step:
            return i, j, equal
        i, j = i + step[0], j + step[1]


def align(a: np.ndarray, b: np.ndarray, places: list[int], source_places: list[int]) -> list[tuple[int, int, int, int, int]]:
    """Aligned stretches along a chain: start and end in each text, and equal words."""
    out, reached = [], 0
    for p, q in zip(places, source_places):
        if p < reached or p + SEED_WORDS > len(a) or q + SEED_WORDS > len(b):
            continue
        i, j, equal = extend(a[p:], b[q:])
        back_i, back_j, back_equal = extend(a[reached:p][::-1], b[:q][::-1])
        out.append((p - back_i, p + i, q - back_j, q + j, equal + back_equal))
        reached = p + max(i, 1)
    return out


def join_stretches(stretches: list[tuple[int, int, int, int, int]], min_words: int) -> list[tuple[int, int, int, int, int]]:
    """The passages that the stretches of one chain form, the gaps between them included:
    from each stretch on the longest one that has `min_words` words and enough equal ones."""
    if not stretches or stretches[-1][1] - stretches[0][0] < min_words:
        return []
    start, end, source_start, source_end, equal = np.array(stretches).T
    # Words of the source that two neighbours both use count once.
    twice = np.r_[0, np.maximum(source_end[:-1] - source_start[1:], 0)]
    total, out, i = np.cumsum(equal - twice), [], 0
    while i < len(stretches):
        same = total[i:] - total[i] + equal[i]
        length = end[i:] - start[i]
        fits = np.flatnonzero((length >= min_words) & (same >= MIN_SHARE * np.maximum(length, source_end[i:] - source_start[i])))
        if len(fits):
            j = i + int(fits[-1])
            out.append((int(start[i]), int(end[j]), int(source_start[i]), int(source_end[j]), int(same[j - i])))
            i = j
        i += 1
    return out


def open_runs(anchored: DataFrame, found: DataFrame, min_words: int) -> DataFrame:
    """Where runs of `min_words` words may start that earlier documents hold although no
    found passage covers them: doc_id, starts. `anchored` has the ties of the anchors."""
    before = min_words - min_words // 2

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, starts = [], []
            for doc, places, cuts in zip(*(batch[c].to_pylist() for c in ("doc_id", "places", "cuts"))):
                # Every run around an anchor.
                step = np.zeros(max(places) + 2, np.int64)
                np.add.at(step, np.maximum(np.array(places) - before, 0), 1)
                np.add.at(step, np.array(places) + 1, -1)
                at = np.flatnonzero(np.cumsum(step)[:-1])
                bare = np.ones(len(step) + min_words, bool)
                for cut in cuts or []:
                    bare[cut["start_word"]:cut["end_word"]] = False
                bare = running(bare)
                at = at[bare[at + min_words] > bare[at]]
                if len(at):
                    ids.append(doc)
                    starts.append(at)
            if ids:
                yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(starts, pa.list_(pa.int32()))], ["doc_id", "starts"])

    places = anchored.groupBy("doc_id").agg(F.collect_set("place").alias("places"))
    cuts = found.groupBy("doc_id").agg(F.collect_set(F.struct("start_word", "end_word")).alias("cuts"))
    return places.join(cuts, "doc_id", "left").mapInArrow(lean(run), "doc_id long, starts array<int>")


def fewest(tied: DataFrame, words: int) -> DataFrame:
    """Of the ties of whole runs, a few whose runs cover the same words of each document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "doc_id"):
            doc, place = table["doc_id"].to_numpy(), table["place"].to_numpy().astype(np.int64)
            kept, i = [], 0
            while i < len(doc):
                kept.append(i)
                # The last run that touches this one, or the next beyond it.
                last = int(np.searchsorted(doc, doc[i], "right"))
                i = max(i + 1, i + int(np.searchsorted(place[i:last], place[i] + words, "right")) - 1)
            yield from table.take(pa.array(kept)).to_batches()

    return tied.repartition("doc_id").sortWithinPartitions("doc_id", "place").mapInArrow(lean(run), tied.schema)


def run_ties(docs: DataFrame, opened: DataFrame, min_words: int) -> DataFrame:
    """Ties, as from `ties`, of the runs at the given starts to the first document that
    has the same run."""
    schema = "run long, doc_id long, place int"
    before = min_words - min_words // 2

    def rows(part: pa.RecordBatch, w: Words, first: np.ndarray, value: np.ndarray, place: np.ndarray | None = None) -> pa.RecordBatch:
        text = w.text[first]
        return pa.RecordBatch.from_pydict({"run": pa.array(value.view(np.int64)), "doc_id": part["doc_id"].take(pa.array(text)),
                                           "place": pa.array((first - w.first[text] if place is None else place).astype(np.int32))})

    def asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                w = Words(part["text"], LOWER)
                first, value = w.grams(min_words)
                wanted = np.zeros(len(w.hash) + 1, bool)
                for a, b, starts in zip(w.first[:-1], w.first[1:], part["starts"].to_pylist()):
                    at = a + np.array(starts, np.int64)
                    wanted[at[at < b]] = True
                yield rows(part, w, first[wanted[first]], value[wanted[first]])
                # The anchors in these runs, with the place -1.
                first, value = anchors(w, min_words)
                near = running(wanted)
                kept = near[first + 1] > near[np.maximum(first - before, 0)]
                yield rows(part, w, first[kept], value[kept], np.full(int(kept.sum()), -1))

    runs = materialize(likely_rows(docs, opened).join(opened, "doc_id").select("doc_id", "text", "starts").mapInArrow(lean(asked), schema))
    # Another text with such a run has its anchor too; anchors are few, so their filter is sharp.
    anchored, table = remainders(runs.where("place < 0"), "run", ANCHOR_BITS), remainders(runs.where("place >= 0"), "run")

    def held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                w = Words(part["text"], LOWER)
                first, value = anchors(w, min_words)
                first = first[may_occur(anchored, value.view(np.int64))]
                step = np.bincount(np.maximum(first - before, 0), minlength=len(w.hash) + 1) - np.bincount(first + 1, minlength=len(w.hash) + 1)
                near = np.cumsum(step) > 0
                first, value = w.grams(min_words)
                maybe = np.flatnonzero(near[first])
                maybe = maybe[may_occur(table, value[maybe].view(np.int64))]
                yield rows(part, w, first[maybe], value[maybe])

    source = materialize(docs.where("doc_id is not null").mapInArrow(lean(held), schema).groupBy("run").agg(
        F.min(F.struct("doc_id", "place")).alias("first")).selectExpr("run", "first.doc_id source", "first.place source_place"))
    return fewest(runs.where("place >= 0").join(source, "run").where("doc_id > source").select("doc_id", "source", "place", "source_place"), min_words)


def passages_along(docs: DataFrame, tied: DataFrame, min_words: int) -> DataFrame:
    """The passages around the chains of the given ties."""
    found = materialize(chains(tied))
    wanted = found.select("doc_id", "low", "high").union(found.select("source", "source_low", "source_high")).distinct()
    words = materialize(word_ranges(docs, wanted))
    pairs = found.join(words, ["doc_id", "low", "high"]).join(
        words.toDF("source", "source_low", "source_high", "source_words"), ["source", "source_low", "source_high"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for r in batch.to_pylist():
                a, b, low, source_low = np.frombuffer(r["words"], np.uint32), np.frombuffer(r["source_words"], np.uint32), r["low"], r["source_low"]
                rows += [(r["doc_id"], low + s, low + e, r["source"], source_low + t, source_low + f, equal)
                         for s, e, t, f, equal in join_stretches(
                             align(a, b, [p - low for p in r["places"]], [q - source_low for q in r["source_places"]]), min_words)]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (
                    pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.int32(), pa.int32()))],
                    [f.split()[0] for f in PASSAGES.split(", ")])

    return pairs.mapInArrow(lean(run), PASSAGES).distinct()


def shared_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Passages of at least `min_words` words that a document shares with an earlier one.

    One row per passage: its words in the document (end exclusive, counted from 0), the
    earlier document, where the passage stands there, and how many words are equal, at
    least 80 percent. Words are compared without regard to the case of A to Z. The first
    document that holds a passage has no row for it; the others name one before them. Null and short texts share nothing; rows that repeat a doc_id count as one
    document. Only doc_id and text are read.
    """
    docs = docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text")
    found = materialize(passages_along(docs, ties(docs, seeds), min_words))
    opened = materialize(open_runs(ties(docs, lambda w: anchors(w, min_words)), found, min_words))
    if opened.isEmpty():
        return found
    return found.union(passages_along(docs, run_ties(docs, opened, min_words), min_words)).distinct()


def without_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """The documents with the passages' words cut out; those left without a word go.

    All columns of `docs` come back; only text changes.
    """
    columns, schema = docs.columns, docs.schema
    # A name that no column of the documents has.
    own = "cuts_" + "_" * max(map(len, columns))
    cuts = passages.groupBy(F.col("doc_id").alias(f"{own}id")).agg(F.collect_set(F.struct("start_word", "end_word")).alias(own))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch):
                w, texts, keep = Words(part["text"]), part["text"].to_pylist(), []
                for row, ranges in enumerate(part[own].to_pylist()):
                    a, b = int(w.first[row]), int(w.first[row + 1])
                    if ranges:
                        left = np.ones(b - a, bool)
                        for r in ranges:
                            left[r["start_word"]:r["end_word"]] = False
                        raw, base = w.data[w.at[row]:w.at[row + 1]], int(w.at[row])
                        stay = np.ones(len(raw), bool)
                        for k in np.flatnonzero(~left):
                            # A word goes with the white space that follows it.
                            stop = int(w.start[a + k + 1]) - base if a + k + 1 < b else len(raw)
                            stay[int(w.start[a + k]) - base:stop] = False
                        texts[row] = raw[stay].tobytes().decode("utf-8")
                        if not left.any():
                            continue
                    keep.append(row)
                out = part.select(columns).set_column(columns.index("text"), "text", pa.array(texts, pa.string()))
                yield out.take(pa.array(keep, pa.int64()))

    return docs.join(cuts, docs["doc_id"] == F.col(f"{own}id"), "left").select(*[docs[c] for c in columns], own).mapInArrow(lean(run), schema)
