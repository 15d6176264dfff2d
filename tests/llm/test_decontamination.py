import random
import re

import numpy as np
import pytest

from leafledger.llm.decontamination import (
    WindowTable,
    drop_contaminated,
    find_contamination,
)
from tests.llm.corpus import (
    DOCUMENTS,
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    generate_text,
)
from tests.support.tables import create_df, rows

ITEMS_SCHEMA = "item_id bigint, text string"
RESULT_COLUMNS = ("n_words", "n_hit", "item_ids", "contaminated")


def reference_tokenize(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def reference_contamination(text, items, window):
    ids_by_ngram = {}
    for item_id, item_text in items:
        words = reference_tokenize(item_text)
        for start in range(max(1, len(words) - window + 1) if words else 0):
            ids_by_ngram.setdefault(tuple(words[start : start + window]), set()).add(
                item_id
            )
    words = reference_tokenize(text)
    hit_positions = set()
    ids = set()
    for length in set(map(len, ids_by_ngram)):
        for start in range(len(words) - length + 1):
            if matched_ids := ids_by_ngram.get(tuple(words[start : start + length])):
                hit_positions.update(range(start, start + length))
                ids |= matched_ids
    return (
        len(words),
        len(hit_positions),
        sorted(ids - {None}),
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


@pytest.mark.parametrize(
    ("window", "part_bytes"), [(13, 1 << 20), (4, 1 << 20), (13, 500)]
)
def test_hits_match_brute_force(spark, window, part_bytes):
    rng = random.Random(window)
    items = [
        (n, generate_text(n, n, n_distinct=4 if n > 4 else 60)) for n in range(1, 25)
    ]
    items += [items[20], (21, "Ünï, ÇÖDÉ"), (None, "ONE!"), (90, None), (91, "?!")]
    items += [(92, LONG_TEXT[-120:])]
    texts = [
        f"{generate_text(-n, n, 5)} {rng.choice(items[:24])[1].upper()}; {generate_text(n, n % 7, 60)}"
        for n in range(150)
    ]
    # An item split across two adjacent documents must not match either of them.
    texts += [*EDGE_CASE_TEXTS, LONG_TEXT[-120:-60], LONG_TEXT[-60:]]
    docs_df = make_documents(
        spark, texts, ["n_hit", "item_id", "digest", "row", "seen", "span"]
    )
    result_df = find_contamination(
        docs_df,
        create_df(spark, ITEMS_SCHEMA, items),
        window=window,
        part_bytes=part_bytes,
    )
    assert collect_by_id(result_df, *RESULT_COLUMNS) == [
        reference_contamination(text, items, window) for text in texts
    ]


def test_contamination_threshold_is_five_percent_of_words(spark):
    item_text = generate_text("item", 13).replace("w", "q")
    benchmark_df = create_df(spark, ITEMS_SCHEMA, [(7, item_text)])
    texts = [f"{generate_text(n, n)} {item_text}" for n in (247, 248)]
    docs_df = create_df(
        spark, DOCUMENTS, [(None, texts[0]), (1, texts[1]), (1, texts[1])]
    )
    result_df = find_contamination(docs_df, benchmark_df)
    assert rows(result_df, "hit_spans", "contaminated") == [
        ([(247, 260)], True)
    ] + 2 * [([(248, 261)], False)]
    assert rows(drop_contaminated(docs_df, benchmark_df)) == 2 * [(1, texts[1])]
    assert drop_contaminated(docs_df, benchmark_df.limit(0)).count() == 3


def test_shift_table_skips_most_positions(monkeypatch):
    pattern = np.arange(1, 14, dtype=np.uint32)
    table = WindowTable(pattern, np.array([0]), np.array([0]), 13)
    words = np.zeros(10_000, np.uint32)
    words[5_000:5_013] = pattern
    probed_positions = []
    original_slots = table._slots
    monkeypatch.setattr(
        table,
        "_slots",
        lambda w, pos: probed_positions.extend(pos) or original_slots(w, pos),
    )
    assert table.occurrences(words)[0].tolist() == [5_000]
    assert len(probed_positions) < len(words) / 10
