"""Benchmark contamination detection using a positional inverted index.

The corpus is indexed as postings (term, document, position). Each benchmark n-gram is looked up by intersecting the
posting lists of its rarest terms, shifted by their offsets in the n-gram. Only the few candidate documents are read
again to verify the full n-gram. Postings for common words are never shuffled.

Tokens are runs of ASCII letters, ASCII digits and non-ASCII characters, with A-Z lowercased. Null text has no tokens.
An n-gram is `window` consecutive tokens of an item; a shorter item yields one n-gram, or none if it has no tokens.
Each row is evaluated on its own text, even if its id is null or duplicated. Other columns are ignored.
"""

from __future__ import annotations

from functools import partial
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farehouse.llm.documents import select_keyed_texts, row_key, text_or_empty
from farehouse.llm.spreading import MaterializedLookup, broadcast_if_small
from farehouse.sources.scratch import materialize

# Java matches this character class several times faster than the negated separator class.
_WORD = r"[a-z0-9\x{80}-\x{10FFFF}]+"
END_OF_TEXT = ""
DEFAULT_WINDOW = 10
_INTERSECTED_LISTS = 2


def build_index(
    docs: DataFrame,
    benchmark: DataFrame | None = None,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Build a positional inverted index with columns `term`, `doc` and `position`.

    Each text ends with an `END_OF_TEXT` sentinel whose position is the token count. Write the index to a table to
    search multiple benchmarks without tokenizing the corpus again. If `benchmark` is given, only its vocabulary needs
    to be indexed, since no other term can be part of a match.
    """

    def tokenize_with_sentinel(text: Column) -> Column:
        return F.array_append(_tokenize(text), END_OF_TEXT)

    postings = select_keyed_texts(docs, id_col, text_col).select(
        "doc",
        F.posexplode(tokenize_with_sentinel(F.col("text"))).alias("position", "term"),
    )
    if benchmark is None:
        return postings.select("term", "doc", "position")
    items = benchmark.select(text_or_empty(benchmark, "text").alias("text")).union(
        docs.sparkSession.sql("SELECT ''")
    )
    vocabulary = items.select(
        F.explode(tokenize_with_sentinel(F.col("text"))).alias("term")
    ).distinct()
    return MaterializedLookup(vocabulary).prefilter(postings, "term")


def find_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = DEFAULT_WINDOW,
    slop: int = 0,
    index: DataFrame | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Find all occurrences of n-grams from `benchmark` (`item_id`, `text`), reporting duplicate rows once.

    Returns `doc_id`, `item_id`, `phrase`, the token positions `start` and `end` (exclusive), and `gaps`. An exact match
    has no gaps. A proximity match has the n-gram's tokens in order, with up to `slop` other tokens among them.
    `index` is a saved `build_index` result for these documents; if omitted, one is built in scratch storage.
    """
    candidates, ngram_lookup, _ = _find_candidates(
        docs, benchmark, window, slop, index, id_col, text_col
    )
    matches = _verify_candidates(
        select_keyed_texts(docs, id_col, text_col), candidates, slop
    )
    return ngram_lookup.added_to(matches, "phrase", spread_by="doc").select(
        "doc.doc_id",
        "item_id",
        F.array_join("phrase", " ").alias("phrase"),
        "start",
        "end",
        (F.col("end") - F.col("start") - F.size("phrase")).alias("gaps"),
    )


def contamination_report(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = DEFAULT_WINDOW,
    slop: int = 0,
    index: DataFrame | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_hit` (tokens within a match), sorted `item_ids` and `contaminated` for each row.

    An item with a null id counts towards `n_hit` but is not listed. With an empty benchmark every document is clean,
    and an empty corpus returns no rows. See `find_matches` for the arguments.
    """
    candidates, ngram_lookup, index = _find_candidates(
        docs, benchmark, window, slop, index, id_col, text_col
    )
    matches = _verify_candidates(
        select_keyed_texts(docs, id_col, text_col), candidates, slop
    )
    hit_counts = (
        matches.select(
            "doc", F.explode(F.sequence("start", F.col("end") - 1)).alias("position")
        )
        .groupBy("doc")
        .agg(F.count_distinct("position").alias("n_hit"))
    )
    matched_items = (
        ngram_lookup.added_to(
            matches.select("doc", "phrase").distinct(), "phrase", spread_by="doc"
        )
        .groupBy("doc")
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )
    return (
        index.filter(F.col("term") == END_OF_TEXT)
        .join(broadcast_if_small(hit_counts.join(matched_items, "doc")), "doc", "left")
        .select(
            "doc.doc_id",
            F.col("position").cast("long").alias("n_words"),
            F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
            F.col("n_hit").isNotNull().alias("contaminated"),
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = DEFAULT_WINDOW,
    slop: int = 0,
    index: DataFrame | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop the rows matched by `find_matches`, preserving all columns. Clean rows are not deduplicated."""
    candidates, _, _ = _find_candidates(
        docs, benchmark, window, slop, index, id_col, text_col
    )
    keyed_rows = docs.select(
        F.struct("*").alias("row"), row_key(docs, id_col, text_col).alias("doc")
    )
    matches = _match_spans(F.col("row")[text_col].cast("string"), slop)
    is_clean = F.col("candidates").isNull() | F.forall(
        matches, lambda match: F.size(match["spans"]) == 0
    )
    return keyed_rows.join(candidates, "doc", "left").filter(is_clean).select("row.*")


def _find_candidates(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int,
    slop: int,
    index: DataFrame | None,
    id_col: str,
    text_col: str,
) -> tuple[DataFrame, MaterializedLookup, DataFrame]:
    """Return the `candidates` (`phrase`, `starts`) per `doc`, the benchmark n-gram lookup, and the index."""
    if window < 1 or slop < 0:
        raise ValueError("window must be at least 1 and slop at least 0")
    if index is None:
        index = materialize(
            build_index(docs, benchmark, id_col=id_col, text_col=text_col)
        )
    ngram_lookup = MaterializedLookup(_benchmark_ngrams(benchmark, window))
    phrase_lookup = MaterializedLookup(
        _with_rarest_terms(ngram_lookup.rows.select("phrase").distinct(), index)
    )
    grouped_hits = _intersect_postings(index, phrase_lookup.rows, slop).groupBy(
        "doc", "probe"
    )

    def get_candidate_starts(anchor: Column) -> Column:
        return F.filter(
            F.sequence(anchor - F.col("lead") - slop, anchor - F.col("lead")),
            lambda start: start >= 0,
        )

    candidates = (
        phrase_lookup.added_to(
            materialize(grouped_hits.agg(F.collect_set("anchor").alias("anchors"))),
            "probe",
            spread_by="doc",
        )
        .withColumn("starts", F.flatten(F.transform("anchors", get_candidate_starts)))
        .groupBy("doc")
        .agg(F.collect_list(F.struct("phrase", "starts")).alias("candidates"))
    )
    return broadcast_if_small(candidates), ngram_lookup, index


def _verify_candidates(texts: DataFrame, candidates: DataFrame, slop: int) -> DataFrame:
    """Check candidates against the text and materialize the full matches as `doc`, `phrase`, `start` and `end`."""
    phrase_spans = texts.join(candidates, "doc").select(
        "doc", F.inline(_match_spans(F.col("text"), slop))
    )
    return materialize(
        phrase_spans.select("doc", "phrase", F.inline("spans")).distinct()
    )


def _tokenize(text: Column) -> Column:
    # `lower` is much faster than `translate`, but would also change letters outside A-Z.
    is_ascii = F.octet_length(text) == F.length(text)
    lowercased = F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )
    return F.regexp_extract_all(lowercased, F.lit(_WORD), 0)


def _benchmark_ngrams(benchmark: DataFrame, window: int) -> DataFrame:
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    return (
        benchmark.select(
            "item_id", _tokenize(text_or_empty(benchmark, "text")).alias("words")
        )
        .select(
            "item_id",
            F.explode(
                F.transform(starts, lambda start: F.slice("words", start, window))
            ).alias("phrase"),
        )
        .filter(F.size("phrase") > 0)
        .distinct()
    )


def _with_rarest_terms(phrases: DataFrame, index: DataFrame) -> DataFrame:
    """Add `rarest`: the phrase's terms with the shortest posting lists, each with its `gap` from the first.

    The first term is the anchor, and `lead` is its offset in the phrase. `probe` is a hash of `rarest`, used as a join
    key. Overlapping n-grams usually have the same key and so share one lookup.
    """
    term_counts = MaterializedLookup(
        index.groupBy("term").agg(F.count("*").alias("postings"))
    )
    terms = phrases.select("phrase", F.posexplode("phrase").alias("offset", "term"))
    terms_by_frequency = F.sort_array(
        F.collect_list(F.struct("postings", "offset", "term"))
    )
    return (
        term_counts.added_to(terms, "term", spread_by="phrase")
        .groupBy("phrase")
        .agg(F.slice(terms_by_frequency, 1, _INTERSECTED_LISTS).alias("rarest"))
        .withColumn("lead", F.col("rarest")[0]["offset"])
        .withColumn(
            "rarest",
            F.expr(
                "transform(rarest, each -> struct(each.term AS term, each.offset - lead AS gap))"
            ),
        )
        .withColumn("probe", F.xxhash64("rarest"))
    )


def _intersect_postings(index: DataFrame, phrases: DataFrame, slop: int) -> DataFrame:
    """Return `doc`, `probe` and each `anchor` position where all probe terms are within `slop` of their expected gaps.

    Posting lists are intersected rarest first. At intermediate steps, `probe` is the hash of the terms matched so far.
    """

    def build_probe_key(num_terms: int) -> Column:
        return F.xxhash64(F.slice("rarest", 1, num_terms))

    def prefilter_postings(term_lookup: MaterializedLookup) -> DataFrame:
        return MaterializedLookup(term_lookup.rows.select("term").distinct()).prefilter(
            index, "term"
        )

    anchor = F.col("rarest")[0]
    term_lookup = MaterializedLookup(
        phrases.select(
            anchor["term"].alias("term"), build_probe_key(1).alias("probe")
        ).distinct()
    )
    anchor_postings = term_lookup.added_to(
        prefilter_postings(term_lookup), "term", spread_by="doc"
    ).filter("probe IS NOT NULL")
    hits = anchor_postings.selectExpr("doc", "probe", "position AS anchor")
    for rank in range(1, _INTERSECTED_LISTS):
        # Fall back to the anchor term if the phrase has fewer terms than there are lists to intersect.
        next_term = F.inline(F.array(F.coalesce(F.get("rarest", rank), anchor)))
        term_lookup = MaterializedLookup(
            phrases.select(
                build_probe_key(rank).alias("probe"),
                build_probe_key(rank + 1).alias("longer"),
                next_term,
            ).distinct()
        )
        expected_position = F.col("anchor") + F.col("gap")
        hits = (
            term_lookup.added_to(hits, "probe", spread_by="doc")
            .withColumn(
                "position",
                F.explode(
                    F.sequence(expected_position - slop, expected_position + slop)
                ),
            )
            .join(
                prefilter_postings(term_lookup).hint("merge"),
                ["doc", "position", "term"],
                "left_semi",
            )
            .selectExpr("doc", "longer AS probe", "anchor")
        )
    return hits


def _match_spans(text: Column, slop: int) -> Column:
    """Map each of a row's `candidates` to its `phrase` and the `spans` where the full phrase occurs in the text."""

    def verify_candidate(tokens: Column, candidate: Column) -> Column:
        def build_span(start: Column) -> Column:
            return F.struct(
                start.alias("start"),
                _match_end(tokens, candidate["phrase"], start, slop).alias("end"),
            )

        spans = F.filter(
            F.transform(candidate["starts"], build_span),
            lambda span: span["end"].isNotNull(),
        )
        return F.struct(candidate["phrase"].alias("phrase"), spans.alias("spans"))

    # The outer `transform` only binds the tokens to a variable, so the text is tokenized once for all candidates.
    return F.transform(
        F.array(_tokenize(text)),
        lambda tokens: F.transform("candidates", partial(verify_candidate, tokens)),
    )[0]


def _match_end(tokens: Column, phrase: Column, start: Column, slop: int) -> Column:
    """Return the exclusive end of the shortest match of `phrase` beginning at `start`, or null if there is none."""
    search_tokens = F.slice(tokens, start + 1, F.size(phrase) + slop)

    def make_state(num_matched: Column, end: Column) -> Column:
        return F.struct(num_matched.alias("matched"), end.alias("end"))

    def consume_token(state: Column, token: Column) -> Column:
        expected_token = F.get(phrase, state["matched"])
        next_state = make_state(
            state["matched"] + (token == expected_token).cast("int"), state["end"] + 1
        )
        return F.when(expected_token.isNull(), state).otherwise(next_state)

    def finish(state: Column) -> Column:
        return F.when(state["matched"] == F.size(phrase), state["end"])

    return F.when(
        F.get(tokens, start) == phrase[0],
        F.aggregate(search_tokens, make_state(F.lit(0), start), consume_token, finish),
    )
