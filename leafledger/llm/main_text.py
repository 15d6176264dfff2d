"""Extract the main text of web pages by removing boilerplate repeated across a host's pages.

A host's pages are concatenated into one token stream, in which each text block contributes its
layout slot, its words and an end marker. A suffix array over the stream finds the long substrings
shared by different pages. Repeated text is boilerplate if it appears on most pages, and so is a
slot whose text is mostly repeated, such as one for rotating ads. A passage quoted by a few articles
is neither. Duplicate pages share a content hash, called a story, and are counted once.

A host too large for one task is partitioned into cohorts of pages, each with its own stream. The
cohorts compare 64-bit hashes of all their windows (the token n-grams that may repeat), so every
count covers the whole host.

Repetition cannot detect reader comments, or any boilerplate on a single-page host, so text that the
markup identifies as a menu, ad or comment is also removed. Neither repetition nor wrapper element
names ever cause a page's body to be removed; see `ArticleClassifier`.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StringType, StructField, StructType

from leafledger.frames import as_column, union_by_name, with_expressions
from leafledger.llm import window_counts
from leafledger.llm.arrays import (
    TokenizedTexts,
    deflate,
    inflate,
    list_array,
    lengths_to_offsets,
    lengths_to_row_indices,
    row_sums,
    mix_hashes,
)
from leafledger.llm.article import BLOCK_DTYPE, ArticleClassifier, build_block_table
from leafledger.llm.columns import text_or_empty, to_utf8_bytes, with_arrow_columns
from leafledger.llm.html_blocks import NAMED, Block, parse_blocks
from leafledger.llm.suffix_array import count_owners, mark_covered_positions
from leafledger.operators.joins import lookup
from leafledger.runtime import shuffle_partitions, choose_task_count

_HOST_PATTERN = r"^(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*)"
# Minimum number of pages a passage must appear on to count as site-wide: (prose, non-prose).
_MIN_SITE_PAGES = (5, 3)
# Approximate ratio of a page's in-memory size to its compressed size on disk.
_COMPRESSION_RATIO = 8
# A heavily duplicated story is salted into parts, sized so that this many fill a cohort.
_PARTS_PER_COHORT = 4
# Pages per part that are sampled and parsed up front to detect such skewed stories.
_PROBES_PER_PART = 4
# Sentinel window hash attributed to every story, so its count is the total number of stories.
_ALL_STORIES = np.zeros(1, np.uint64)
_HASH_BASE = np.uint64(0xD1342543DE82EF95)
_COUNT_BYTES = 4
_COHORT_KEY = ("host", "cohort")
_SLOT_TOTALS_SCHEMA = pa.schema(
    {"host": pa.string()}
    | dict.fromkeys(["cohort", "slot", "flow", "n_repeated", "n_unique"], pa.int64())
)


def extract_main_text(
    pages: DataFrame,
    *,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
    min_repeat: int = 8,
    cohort_pages: int = 500,
    cohort_bytes: int = 4 << 20,
) -> DataFrame:
    """Return each row's ``page_id``, ``url`` and ``text``, with blocks separated by blank lines.

    A repeat must span ``min_repeat`` tokens, or a whole block outside an article's prose. A large
    host is hash-partitioned into cohorts of at most roughly ``cohort_pages`` pages and
    ``cohort_bytes`` bytes. Repeat counts and slot totals are aggregated per host before any page is
    classified, so these two limits bound the task size without affecting the output. Pages are
    shuffled once, provided the lists of large hosts and heavily duplicated stories can be
    broadcast, and the number of tasks scales with the input size.

    Null, empty and textless pages yield '', and long pages are not truncated. Pages without a host
    are treated as one site. Duplicate rows and copies of an article count as one page, so they keep
    their text. Empty input gives empty output, and only the id, URL and HTML columns are read.
    """
    pages = pages.select(
        as_column(id_column), as_column(url_column), to_utf8_bytes(html_column)
    )
    pages = pages.toDF("page_id", "url", "html").withColumn(
        "n_bytes", F.octet_length("html")
    )
    pages = pages.withColumn(
        "host", F.regexp_extract(F.lower(text_or_empty("url")), _HOST_PATTERN, 1)
    )
    n_tasks = max(
        shuffle_partitions(pages.sparkSession),
        choose_task_count(pages, fan_out=_COMPRESSION_RATIO),
    )
    schema = StructType(
        [*pages.select("page_id", "url").schema, StructField("text", StringType())]
    )
    pages = _parse_into_cohorts(pages, cohort_pages, cohort_bytes)

    def group_by_cohort(df: DataFrame) -> GroupedData:
        # Assign a host's cohorts round-robin, since hashing would put several full ones in a task.
        df = df.withColumn("task", F.expr(f"int(pmod(hash(host) + cohort, {n_tasks}))"))
        return df.repartitionById(n_tasks, "task").groupBy("task", *_COHORT_KEY)

    # Keep all passes over the cohorts in one query plan so they reuse a single parse and shuffle.
    cohorts = group_by_cohort(pages)
    fingerprints = cohorts.applyInArrow(
        lambda cohort: _list_fingerprints(cohort, min_repeat),
        from_arrow_schema(window_counts.FINGERPRINTS_SCHEMA),
    )
    shared_fingerprints = window_counts.find_shared_fingerprints(fingerprints, n_tasks)
    windows = cohorts.cogroup(group_by_cohort(shared_fingerprints)).applyInArrow(
        lambda cohort, cohort_fingerprints: _count_windows(
            cohort, cohort_fingerprints, min_repeat
        ),
        from_arrow_schema(window_counts.WINDOWS_SCHEMA),
    )
    repeats = window_counts.aggregate_window_counts(windows, n_tasks)
    totals = cohorts.cogroup(group_by_cohort(repeats)).applyInArrow(
        lambda cohort, cohort_repeats: _aggregate_slot_totals(
            cohort, cohort_repeats, min_repeat
        ),
        from_arrow_schema(_SLOT_TOTALS_SCHEMA),
    )
    return cohorts.cogroup(
        group_by_cohort(union_by_name([repeats, _find_template_slots(totals)]))
    ).applyInArrow(
        lambda cohort, host_stats: _extract_cohort_texts(
            cohort, host_stats, min_repeat
        ),
        schema,
    )


def _parse_pages(htmls: pa.Array) -> pa.StructArray:
    """Parse each page into its story hash (null if it has no text) and its compressed blocks."""
    pages = [_serialize_page(parse_blocks(html.decode())) for html in htmls.to_pylist()]
    story_hashes = iter(
        _TokenStream(filter(None, pages)).stories().tolist() if any(pages) else []
    )
    stories = pa.array(
        [next(story_hashes) if page else None for page in pages], pa.int64()
    )
    blocks = pa.array(map(deflate, pages), pa.binary())
    return pa.StructArray.from_arrays([stories, blocks], ["story", "blocks"])


def _serialize_page(page: list[Block]) -> bytes:
    """Serialize a page's block table and words so that later passes can read them vectorized."""
    if not page:
        return b""
    words = " ".join([" ".join(block.words) for block in page])
    return (
        len(page).to_bytes(_COUNT_BYTES)
        + build_block_table(page).tobytes()
        + words.encode()
    )


def _parse_into_cohorts(
    pages: DataFrame, cohort_pages: int, cohort_bytes: int
) -> DataFrame:
    """Parse pages and assign cohorts by story, so that per-cohort story counts can be summed.

    A story with too many copies is salted into parts and recorded in ``split_story``. These skewed
    stories are detected by parsing a size-weighted sample of pages. Salting only balances the
    tasks: a story is counted once either way. ``n_cohorts`` is null for single-cohort hosts.
    """

    def parse_html(df: DataFrame) -> DataFrame:
        return with_arrow_columns(
            df, F.col("html"), _parse_pages, "story bigint, blocks binary"
        )

    page_key = ["page_id", "url"]
    cohorts_needed = F.greatest(
        F.count("*") / cohort_pages, F.sum("n_bytes") / cohort_bytes
    )
    size_aggs = F.ceil(cohorts_needed).alias("n_cohorts"), F.sum("n_bytes").alias(
        "host_bytes"
    )
    large_hosts = pages.groupBy("host").agg(*size_aggs).where("n_cohorts > 1")
    pages = lookup(pages, large_hosts, ["host"], page_key)

    sample_interval = max(1, cohort_bytes // (_PARTS_PER_COHORT * _PROBES_PER_PART))
    weight = F.greatest("n_bytes", F.lit(max(1, cohort_bytes // cohort_pages)))
    is_sampled = F.pmod(F.xxhash64(*page_key, "html"), F.lit(sample_interval)) < weight
    n_parts = F.ceil(
        F.sum(F.greatest(weight, F.lit(sample_interval)))
        * _PARTS_PER_COHORT
        / cohort_bytes
    )
    sampled_stories = parse_html(
        pages.where("n_cohorts > 1").where(is_sampled)
    ).groupBy("host", "story")
    skewed_stories = sampled_stories.agg(
        F.when(F.count("*") > 1, n_parts).alias("n_parts")
    ).where("n_parts > 1")

    salt = "pmod(xxhash64(page_id, url, blocks), n_parts)"
    return with_expressions(
        lookup(
            parse_html(pages).drop("html", "n_bytes"),
            skewed_stories,
            ["host", "story"],
            page_key,
        ),
        cohort=f"pmod(xxhash64(story, {salt}), coalesce(n_cohorts, 1))",
        split_story="if(n_parts > 1, story, NULL)",
    ).drop("n_parts")


def _first_value(cohort: pa.Table, column: str) -> str | int | None:
    return cohort[column][0].as_py()


def _build_stream(pages: pa.Table) -> _TokenStream | None:
    """Build a token stream from the pages that have text, or return None if there are none."""
    blocks = pages["blocks"].filter(pages["story"].is_valid())
    return _TokenStream(map(inflate, blocks.to_pylist())) if len(blocks) else None


def _iter_labeled_streams(cohort: pa.Table) -> Iterator[tuple[dict, _TokenStream]]:
    """Yield a labeled stream per split story and one for all other pages (large hosts only)."""
    if _first_value(cohort, "n_cohorts"):
        key = {name: _first_value(cohort, name) for name in _COHORT_KEY}
        split_stories = cohort["split_story"]
        for story in split_stories.unique().to_pylist():
            story_mask = pc.is_in(split_stories, pa.array([story], pa.int64()))
            if stream := _build_stream(
                cohort.select(["story", "blocks"]).filter(story_mask)
            ):
                yield key | {"split_story": story}, stream


def _get_host_ranges(cohort: pa.Table) -> window_counts.HostRanges:
    return window_counts.HostRanges(
        _first_value(cohort, "host_bytes"), _first_value(cohort, "n_cohorts")
    )


def _list_fingerprints(cohort: pa.Table, min_repeat: int) -> pa.Table:
    rows = []
    for label, stream in _iter_labeled_streams(cohort):
        _, hashes = stream.windows(min_repeat)
        rows += (
            label | row for row in _get_host_ranges(cohort).fingerprint_rows(hashes)
        )
    return pa.Table.from_pylist(rows, window_counts.FINGERPRINTS_SCHEMA)


def _count_windows(
    cohort: pa.Table, shared_fingerprints: pa.Table, min_repeat: int
) -> pa.Table:
    """Count the stories containing each window, skipping windows known to be in only one."""
    rows = []
    host_ranges = _get_host_ranges(cohort)
    fingerprints = window_counts.unpacked(shared_fingerprints)
    for label, stream in _iter_labeled_streams(cohort):
        starts, hashes = stream.windows(min_repeat)
        counts, n_stories = stream.own_counts(min_repeat)
        may_repeat = (counts[starts] > 1) | host_ranges.has_fingerprint(
            hashes, fingerprints
        )
        hashes = np.append(_ALL_STORIES, hashes[may_repeat])
        counts = np.append(n_stories, counts[starts[may_repeat]])
        rows += (label | row for row in host_ranges.window_rows(hashes, counts))
    return pa.Table.from_pylist(rows, window_counts.WINDOWS_SCHEMA)


def _aggregate_slot_totals(
    cohort: pa.Table, repeats: pa.Table, min_repeat: int
) -> pa.Table:
    if not (_first_value(cohort, "n_cohorts") and (stream := _build_stream(cohort))):
        return _SLOT_TOTALS_SCHEMA.empty_table()
    totals = stream.slot_totals(stream.counts_from(repeats, min_repeat), min_repeat)
    totals = totals.assign(**{name: _first_value(cohort, name) for name in _COHORT_KEY})
    return pa.Table.from_pandas(totals, _SLOT_TOTALS_SCHEMA, preserve_index=False)


def _detect_template(totals: pd.DataFrame) -> set[tuple[int, int]]:
    """Return (slot, flow) for mostly repeated slots, except in the flow with most unique words."""
    excess_repeated = (
        (totals.n_repeated - totals.n_unique).groupby(totals.slot).transform("sum")
    )
    unique_per_flow = totals.n_unique.groupby(totals.flow).transform("sum")
    template = totals[(excess_repeated > 0) & (unique_per_flow < unique_per_flow.max())]
    return set(zip(template.slot, template.flow))


def _find_template_slots(totals: DataFrame) -> DataFrame:
    """Apply the `_detect_template` rule per host and return each cohort's template slots."""
    totals = with_expressions(
        totals,
        surplus="sum(n_repeated - n_unique) OVER (PARTITION BY host, slot)",
        in_flow="sum(n_unique) OVER (PARTITION BY host, flow)",
    )
    cohorts = totals.groupBy(*_COHORT_KEY).agg(
        F.expr("max(in_flow) AS most"),
        F.expr(
            "collect_list(if(surplus > 0, struct(slot, flow, in_flow), NULL)) AS repeating"
        ),
    )
    cohorts = with_expressions(cohorts, most="max(most) OVER (PARTITION BY host)")
    slots = cohorts.select(*_COHORT_KEY, "most", F.inline("repeating"))
    return slots.where("in_flow < most").select(*_COHORT_KEY, "slot", "flow")


def _extract_cohort_texts(
    cohort: pa.Table, host_stats: pa.Table, min_repeat: int
) -> pa.Table:
    stream = _build_stream(cohort)
    texts = pa.array([], pa.string())
    if stream and _first_value(cohort, "n_cohorts"):
        counts = stream.counts_from(host_stats, min_repeat)
        template = set(
            zip(
                *(host_stats[name].drop_null().to_pylist() for name in ("slot", "flow"))
            )
        )
        n_stories = window_counts.lookup_host_counts(_ALL_STORIES, host_stats)[0]
        texts = stream.texts(
            stream.boilerplate(counts, n_stories, template, min_repeat)
        )
    elif stream:
        texts = _extract_stream_texts(stream, min_repeat)
    has_text = cohort["story"].is_valid().combine_chunks()
    texts = pc.replace_with_mask(pa.repeat("", len(cohort)), has_text, texts)
    return cohort.select(["page_id", "url"]).append_column("text", texts)


def extract_site_main_texts(pages: list[list[Block]], min_repeat: int) -> list[str]:
    """Return the main text of each page of a single site."""
    serialized = [_serialize_page(page) for page in pages if page]
    texts = iter(
        _extract_stream_texts(_TokenStream(serialized), min_repeat).to_pylist()
        if serialized
        else []
    )
    return [next(texts) if page else "" for page in pages]


def _extract_stream_texts(stream: _TokenStream, min_repeat: int) -> pa.Array:
    counts, n_stories = stream.own_counts(min_repeat)
    template = (
        _detect_template(stream.slot_totals(counts, min_repeat))
        if n_stories > 1
        else set()
    )
    return stream.texts(stream.boilerplate(counts, n_stories, template, min_repeat))


class _TokenStream:
    """Token stream over pages encoded by `_serialize_page`. Block ``i`` starts at ``offsets[i]``.

    Each block consists of a slot token, its words and an end marker. The last block of a page has
    a second end marker.
    """

    def __init__(self, pages: Iterable[bytes]):
        pages = [
            (int.from_bytes(page[:_COUNT_BYTES]), page[_COUNT_BYTES:]) for page in pages
        ]
        block_bytes = b"".join([page[: n * BLOCK_DTYPE.itemsize] for n, page in pages])
        texts = pa.array(
            [page[n * BLOCK_DTYPE.itemsize :] for n, page in pages], pa.binary()
        )
        self.blocks = np.frombuffer(block_bytes, BLOCK_DTYPE)
        self._n_words = self.blocks["n_words"].astype(np.int64)
        self._is_prose = self.blocks["is_prose"]
        self._page_offsets = lengths_to_offsets([n for n, _ in pages])
        sizes = self._n_words + 2
        sizes[self._page_offsets[1:] - 1] += 1
        self.offsets = lengths_to_offsets(sizes)
        self._page_bounds = self.offsets[self._page_offsets]
        self._is_word = np.ones(self.offsets[-1], bool)
        starts = self.offsets[:-1]
        for marker_positions in (
            starts,
            starts + self._n_words + 1,
            self._page_bounds[1:] - 1,
        ):
            self._is_word[marker_positions] = False

        self._words = TokenizedTexts.of(
            pc.split_pattern(texts, " ").flatten(), lengths_to_offsets(self._n_words)
        )
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, self._words.spellings()), np.uint64
        )
        self._hashes = np.zeros(self.offsets[-1], np.uint64)
        self._hashes[self._is_word] = hashes[self._words.codes]
        # Include the prose flag: it can vary by page, and equal windows must have equal lengths.
        self._slots = self.blocks["slot"].astype(np.uint64) << 1 | self._is_prose

    def own_counts(self, min_repeat: int) -> tuple[np.ndarray, int]:
        """Count this stream's stories that contain the window at each token, and in total."""
        # Token 0 ends a block. Each page ends in a unique negative token, so no repeat spans pages.
        tokens = np.zeros(self.offsets[-1], np.int64)
        tokens[self._is_word] = 1 + self._words.codes
        tokens[self.offsets[:-1]] = (
            1 + len(self._words.distinct) + pd.factorize(self._slots)[0]
        )
        tokens[self._page_bounds[1:] - 1] = -self._page_bounds[1:]
        distinct_stories, story_indices = np.unique(self.stories(), return_inverse=True)
        owners = np.repeat(story_indices, np.diff(self._page_bounds))
        return count_owners(tokens, self._lengths(min_repeat), owners), len(
            distinct_stories
        )

    def windows(self, min_repeat: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and stream-independent hash of each window that fits within a page."""
        lengths = self._lengths(min_repeat)
        n_tokens = len(self._hashes)
        tokens = np.pad(self._hashes, (0, min_repeat))
        tokens[self.offsets[:-1]] = mix_hashes(~self._slots)
        hashes = lengths.astype(np.uint64)
        short_windows = np.flatnonzero(lengths < min_repeat)
        for offset in range(min_repeat):
            completed = short_windows[lengths[short_windows] <= offset]
            completed_hashes = hashes[completed]
            hashes *= _HASH_BASE
            hashes += tokens[offset : offset + n_tokens]
            hashes[completed] = completed_hashes
        bounds = self._page_bounds
        starts = np.flatnonzero(
            np.arange(n_tokens) + lengths < np.repeat(bounds[1:], np.diff(bounds))
        )
        return starts, hashes[starts]

    def counts_from(self, repeats: pa.Table, min_repeat: int) -> np.ndarray:
        """Look up the host-wide number of stories that contain the window at each token."""
        starts, hashes = self.windows(min_repeat)
        counts = np.ones(len(self._hashes), np.int64)
        counts[starts] = window_counts.lookup_host_counts(hashes, repeats)
        return counts

    def slot_totals(self, counts: np.ndarray, min_repeat: int) -> pd.DataFrame:
        """Sum the repeated and unique word counts by slot and flow."""
        n_repeated = self._words_among(
            mark_covered_positions(counts > 1, self._lengths(min_repeat))
        )
        blocks = pd.DataFrame(
            {name: self.blocks[name].astype(np.int64) for name in ("slot", "flow")}
        )
        blocks = blocks.assign(
            n_repeated=n_repeated, n_unique=self._n_words - n_repeated
        )
        return blocks.groupby(["slot", "flow"], as_index=False).sum()

    def boilerplate(
        self,
        counts: np.ndarray,
        n_stories: int,
        template: set[tuple[int, int]],
        min_repeat: int,
    ) -> np.ndarray:
        """Return a mask of the tokens that are site boilerplate."""
        is_prose = self._is_prose
        lengths = self._lengths(min_repeat)
        block_indices = lengths_to_row_indices(np.diff(self.offsets))
        block_keys = self.blocks["slot"].astype(np.uint64) << 32 | self.blocks["flow"]
        template_keys = np.array(
            [slot << 32 | flow for slot, flow in template], np.uint64
        )
        in_main = self.blocks["in_main"]
        is_paragraph = self.blocks["is_paragraph"]
        is_template = (
            np.isin(block_keys, template_keys) & ~is_prose & ~(in_main & is_paragraph)
        )
        # Drop one-off text in a template slot, such as an ad, unless it may be page content.
        may_be_content = in_main | is_paragraph | self.blocks["with_headline"]
        is_template &= ~may_be_content | self._is_mostly(
            mark_covered_positions(counts > 1, lengths)
        )

        min_stories = np.maximum(
            np.where(is_prose, *_MIN_SITE_PAGES), n_stories // 2 + 1
        )
        is_site_wide = counts >= min_stories[block_indices]
        fits_in_block = (
            np.arange(len(lengths)) + lengths <= self.offsets[1:][block_indices]
        )
        covered_in_block = mark_covered_positions(is_site_wide & fits_in_block, lengths)
        # A repeat that extends from the surrounding template into prose may be a coincidence.
        covered = np.where(
            is_prose[block_indices],
            covered_in_block,
            mark_covered_positions(is_site_wide, lengths),
        )
        return (is_template | self._is_mostly(covered))[
            block_indices
        ] | covered_in_block

    def texts(self, boilerplate: np.ndarray) -> pa.Array:
        """Return each page's article text with the boilerplate removed."""
        page_indices = lengths_to_row_indices(np.diff(self._page_offsets))
        is_boundary = (boilerplate != np.roll(boilerplate, 1)) & np.roll(
            self._is_word, 1
        )
        classifier = ArticleClassifier(
            self.blocks,
            page_indices,
            *map(self._words_among, (boilerplate, is_boundary)),
        )
        keep_mask = ~boilerplate[self._is_word] | np.repeat(
            classifier.spared, self._n_words
        )
        keep_mask &= np.repeat(classifier.kept, self._n_words)
        words = self._words.distinct.take(self._words.codes[keep_mask])
        n_kept_words = row_sums(keep_mask, self._words.offsets)[classifier.kept]
        blocks = pc.binary_join(
            list_array(words, lengths_to_offsets(n_kept_words)), b" "
        )
        pages = list_array(
            blocks, lengths_to_offsets(classifier.kept)[self._page_offsets]
        )
        return pc.binary_join(pages, b"\n\n").cast(pa.string())

    def _is_mostly(self, mask: np.ndarray) -> np.ndarray:
        return 2 * self._words_among(mask) > self._n_words

    def _words_among(self, mask: np.ndarray) -> np.ndarray:
        return row_sums(mask & self._is_word, self.offsets)

    def _lengths(self, min_repeat: int) -> np.ndarray:
        lengths = np.full(len(self._hashes), min_repeat)
        non_prose = ~self._is_prose
        lengths[self.offsets[:-1][non_prose]] = np.minimum(
            min_repeat, self._n_words[non_prose] + 2
        )
        return lengths

    def stories(self) -> np.ndarray:
        """Compute a stream-independent content hash for each page, shared by its duplicates.

        A page with article markup is identified by three MinHash values of its word bigrams, which
        near duplicates usually share. Any other page is identified by all of its text outside
        boilerplate elements.
        """
        bigram_hashes = mix_hashes(mix_hashes(self._hashes) + np.roll(self._hashes, -1))
        is_body = (self.blocks["doubt"] <= NAMED) & ~self.blocks["is_links"]
        in_article = self.blocks["in_main"] & (self.blocks["doubt"] < NAMED)
        is_body = np.repeat(is_body, np.diff(self.offsets)) & self._is_word
        in_article = np.repeat(in_article, np.diff(self.offsets)) & is_body

        story_hashes = row_sums(bigram_hashes * is_body, self._page_bounds)
        n_article_words = row_sums(in_article, self._page_bounds)
        starts = lengths_to_offsets(n_article_words)[:-1][n_article_words > 0]
        bigram_hashes = bigram_hashes[in_article]
        signatures = np.zeros(len(starts), np.uint64)
        for _ in range(3):
            bigram_hashes *= _HASH_BASE
            signatures = mix_hashes(signatures) + np.minimum.reduceat(
                bigram_hashes, starts
            )
        story_hashes[n_article_words > 0] = signatures
        return story_hashes.view(np.int64)
