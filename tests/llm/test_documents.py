"""Corpus operators against plain Python on small made-up documents, odd rows included."""

from __future__ import annotations

import hashlib
import os
import random
import re
import time
import zlib
from collections import Counter, defaultdict
from math import log10

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pricefold.llm import (
    bpe,
    contamination,
    context_counts,
    context_mixing,
    grading,
    line_rules,
    near_duplicates,
    personal_data,
    shards,
    token_counts,
)
from pricefold.llm.components import connected_components
from pricefold.llm.saved import saved
from pricefold.llm.shingles import WordHashes

WORD = re.compile(r"[^\x20\x09-\x0D]+")
draw = random.Random(3)
VOCABULARY = ["".join(draw.choice("abdeinorst") for _ in range(draw.randint(2, 7))) for _ in range(400)]


def prose(words: int) -> str:
    return " ".join(draw.choice(VOCABULARY) + draw.choice(["", "", "", ",", "."]) for _ in range(words)) + "."


def edited(text: str, changes: int) -> str:
    words = text.split(" ")
    for _ in range(changes):
        words[draw.randrange(len(words))] = draw.choice(VOCABULARY)
    return " ".join(words)


BASE = prose(120)
ITEM = prose(30)
# All values that look private are made up for the test.
TEXTS = [
    BASE, BASE, *[edited(BASE, k % 9) for k in range(40)], *[prose(n) for n in (1, 2, 5, 19, 20, 21, 60, 400)],
    None, "", " \n\t ", "One", "one", "x" * 5000, "né à Zürich\xa0 　 x  <|endoftext|> y\n\n  z ", "a\x1cb \x85 c",
    f"{prose(300)} {ITEM} {prose(300)}", f"{prose(2000)}\n{ITEM.upper()}\n{prose(10)}",
    "home | news | sport | about | login | help\n" + "w | v | u | t | s | r | q | p | o | n | m | l | k | j",
    "same words here again and again for ever " * 12,
    f"{prose(30)}\n{prose(4)}\nAll rights reserved.\n{prose(30)}",
    "mail a.b@c-d.org or x@y@z.com_w@v.net, ip 10.2.3.4 1.2.3.999 5.6.7.8.9.10.11.12, card 4539 1488 0343 6467",
    "call +1 (555) 010-9999 190.1.2.3 or 4539148803436467 4539148803436467 token = \"9f86d081884c7d659a2feaa0c55ad015a3bf4f1b\"",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, text, "made up", k) for k, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, id string, block int").repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.where("doc_id < 0")


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_line_measures_match_plain_python(docs):
    for row in line_rules.judge_lines(docs).collect():
        text, found = row["text"] or "", row["quality"]
        words, runs = WORD.findall(text), defaultdict(list)
        for k in range(len(words) - 7):
            runs[tuple(words[k : k + 8])].append(k)
        repeated = {k + j for starts in runs.values() if len(starts) > 1 for k in starts for j in range(8)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        assert (found["n_words"], found["word_chars"]) == (len(words), sum(map(len, words)))
        assert found["n_dup_lines"] == len(lines) - len(set(lines))
        assert found["n_repeat_words"] == len(repeated)
        assert found["base_failed"] == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
        assert not (found["base_failed"] and found["kept"])


def test_lines_that_are_no_text_are_removed(docs):
    found = {row["doc_id"]: row["quality"] for row in line_rules.judge_lines(docs).collect()}
    notice = next(k for k, text in enumerate(TEXTS) if text and "All rights" in text)
    menu = next(k for k, text in enumerate(TEXTS) if text and text.startswith("home |"))
    assert found[notice]["kept"] and "All rights" not in found[notice]["clean_text"]
    assert found[menu]["clean_text"] == "" and not found[menu]["kept"]
    assert found[0]["kept"] and found[0]["clean_text"] == BASE


@pytest.mark.parametrize("width", [2, 5])
def test_duplicate_groups_match_all_pairs(docs, width):
    sets = {}
    for k, text in enumerate(TEXTS):
        words = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = WORD.findall(words)
        sets[k] = {tuple(words[j : j + width]) for j in range(max(1, len(words) - width + 1))} if words else set()
    component = {k: k for k in sets}
    for a in sets:
        for b in range(a):
            shared = len(sets[a] & sets[b])
            if shared and 100 * shared >= 80 * len(sets[a] | sets[b]) and component[a] != component[b]:
                old, new = max(component[a], component[b]), min(component[a], component[b])
                component = {k: new if c == old else c for k, c in component.items()}
    for row in near_duplicates.near_duplicates(docs, width=width).collect():
        k = row["doc_id"]
        assert (row["n_shingles"], row["component_id"], row["kept"]) == (len(sets[k]), component[k], component[k] == k)


@pytest.mark.parametrize("percent", [50, 80, 93])
def test_links_by_differences_from_any_leader_match_all_pairs(spark, percent):
    rows, linked, through_leader = [], set(), set()
    for family in range(1, 61):
        leader = set(draw.sample(VOCABULARY, draw.randint(5, 60)))
        near = [leader ^ set(draw.sample(VOCABULARY, draw.randint(0, 12))) for _ in range(4)]
        sets = [s ^ set(draw.sample(VOCABULARY, draw.randint(0, 4))) or leader for s in near for _ in range(8)]
        texts = pa.array([" ".join(s) for s in sets])
        edits = near_duplicates.edits_of(1)(pa.array([" ".join(leader)] * len(sets)), texts).to_pylist()
        rows += [(-family, 100 * family + k, 100 * family + k, -family, *edit.values()) for k, edit in enumerate(edits)]
        for k, x in enumerate(sets):
            if 100 * len(x & leader) >= percent * len(x | leader):
                through_leader.add((-family, 100 * family + k))
                continue
            for j, y in enumerate(sets):
                if k != j and 100 * len(x & y) >= percent * len(x | y):
                    linked.add((100 * family + min(j, k), 100 * family + max(j, k)))
    schema = "a bigint, b bigint, component bigint, head_component bigint, leader_size bigint, size bigint, edits array<bigint>"
    found = near_duplicates.links_by_edits(spark.createDataFrame(rows, schema), percent).collect()
    assert len(linked) > 100 and {(r["a"], r["b"]) for r in found} == linked | through_leader


def test_components_of_a_chain_and_a_star(spark):
    links = [(k, k + 1) for k in range(10, 40)] + [(100, k) for k in range(101, 130)] + [(7, 7), (130, 129), (130, 129)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert found == {**dict.fromkeys(range(10, 41), 10), **dict.fromkeys(range(100, 131), 100)}


def test_items_are_found_inside_long_documents(spark, docs):
    items = spark.createDataFrame([(1, ITEM), (2, ITEM), (3, "too short"), (4, None), (5, prose(40))], "item_id int, text string")
    for per_block in (2, 100):
        found = docs.select("doc_id", F.explode(contamination.items_in(F.col("text"), items, per_block=per_block)).alias("leak"))
        pairs = sorted((row["doc_id"], row["leak"]["item_id"]) for row in found.collect())
        holders = [k for k, text in enumerate(TEXTS) if text and ITEM.lower() in text.lower()]
        assert len(holders) == 2 and pairs == [(k, item) for k in holders for item in (1, 2)]


def test_items_of_few_words_are_always_found():
    words = prose(4000).split(" ")
    items = [(k, " ".join(words[9 * k : 9 * k + 5 + k % 4])) for k in range(400)]
    found = contamination.ItemIndex(items).found_in(" ".join(words).encode(), 0.8)
    assert [leak["item_id"] for leak in found] == list(range(400))


def test_strict_private_spans_match_the_plain_patterns(docs):
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def valid(kind: str, value: str) -> bool:
        digits = re.sub("[^0-9]", "", value)
        if kind == "ip":
            return all(int(part) <= 255 for part in value.split("."))
        if kind == "card":
            return 13 <= len(digits) <= 19 and personal_data.luhn(digits)
        return kind == "email" or 9 <= len(digits) <= 15

    marked = docs.withColumn("found", personal_data.find_private(F.col("text")))
    marked = marked.withColumn("clean", personal_data.redacted(F.col("text"), F.col("found")))
    rows = {row["doc_id"]: row for row in marked.collect()}
    for k, text in enumerate(TEXTS):
        strict = [(s["kind"], s["start"], s["end"]) for s in rows[k]["found"] if s["strict"]]
        assert strict == [
            (kind, *m.span()) for kind, pattern in patterns.items() for m in re.finditer(pattern, text or "") if valid(kind, m[0])
        ]
    last = rows[len(TEXTS) - 1]["clean"]
    assert last == 'call <PHONE> <IP> or <CARD> <CARD> token = "<SECRET>"'
    assert rows[0]["clean"] == BASE and rows[TEXTS.index(None)]["clean"] is None


def added(text: str) -> list[tuple[str, str]]:
    model = personal_data.BoostedTrees().fit(*personal_data.examples())
    spans = personal_data.added_spans(model, text, personal_data.strict_spans(text))
    return [(personal_data.KINDS[kind], text[a:b]) for kind, a, b in spans]


@pytest.mark.parametrize("address", ["somebody (at) examples.com", "somebody[at]examples.com"])
def test_spelt_out_addresses_are_found_in_texts_without_digits(address):
    # The address is made up for the test.
    assert added(f"please write a mail: {address} thanks") == [("email", address)]


@pytest.mark.parametrize("letters", [0, 250])
def test_long_tokens_are_found_whole(letters):
    # The token is made up for the test.
    token = "".join(draw.choice("ABCDEFGHijklmnop") for _ in range(letters))
    token += "".join(draw.choice("ABCDEFGHijklmnop0123456789") for _ in range(342)) + "=="
    assert added(f"the token = {token} thanks") == [("secret", token)]


def test_encoding_matches_the_library_and_decodes_to_the_text(docs):
    path = tokenizer("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    whole = {row["doc_id"]: row for row in bpe.encode_and_decode(docs, path).collect()}
    digests = {row["doc_id"]: row for row in bpe.token_digests(docs, path).collect()}
    assert len(whole) == len(digests) == len(TEXTS)
    for k, text in enumerate(TEXTS):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert whole[k]["ids"] == ids and whole[k]["decoded"] == (text or "")
        listed = hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert (digests[k]["n_tokens"], digests[k]["ids_sha256"]) == (len(ids), listed)


@pytest.mark.parametrize("chunk", [64, 700, 100_000])
def test_token_counts_do_not_depend_on_the_chunks(docs, chunk):
    path = tokenizer("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    counted = docs.select("doc_id", token_counts.count_tokens(F.col("text"), path, chunk).alias("n")).collect()
    assert {r["doc_id"]: r["n"] for r in counted} == {
        k: len(library.encode(text or "", add_special_tokens=False)) for k, text in enumerate(TEXTS)
    }


def test_shards_are_even_gapless_and_keep_copies_together(docs):
    rows = shards.shard(docs, shards=4).collect()
    sizes, slots, homes = Counter(), defaultdict(list), defaultdict(set)
    for row in rows:
        text = (TEXTS[row["doc_id"]] or "").encode()
        assert (row["size"], row["text_crc32"]) == (len(text) + 1, zlib.crc32(text))
        sizes[row["shard"]] += row["size"]
        slots[row["shard"]].append(row["slot"])
        homes[text].add(row["shard"])
    assert all(sorted(found) == list(range(len(found))) for found in slots.values())
    assert all(len(found) == 1 for found in homes.values())
    assert max(sizes.values()) <= sum(sizes.values()) / 4 + max(len((t or "").encode()) + 1 for t in TEXTS)


def test_minimax_cuts_are_optimal():
    def best(sizes, shards):
        if shards == 1:
            return sum(sizes)
        return min(max(sum(sizes[:k]), best(sizes[k:], shards - 1)) for k in range(len(sizes) + 1))

    for _ in range(60):
        sizes = [draw.randint(1, 30) for _ in range(draw.randint(1, 8))]
        cuts = [0, *shards.minimax_cuts(sizes, 3), len(sizes)]
        assert len(cuts) <= 4 and max(sum(sizes[a:b]) for a, b in zip(cuts, cuts[1:])) == best(sizes, 3)


@pytest.mark.parametrize("place", [0, 700, 1999])
def test_a_large_group_leaves_the_other_shards_even(place):
    sizes = [draw.randint(1, 9) for _ in range(2000)]
    sizes[place] = sum(sizes) // 2
    bounds = [0, *shards.minimax_cuts(sizes, 8), len(sizes)]
    found = sorted(sum(sizes[a:b]) for a, b in zip(bounds, bounds[1:]))
    assert len(found) == 8 and found[-1] == sizes[place]
    assert found[-2] < 1.2 * sum(found[:-1]) / 7


def test_no_shard_stays_empty_while_another_has_several_groups():
    assert len(shards.minimax_cuts([10] * 9, 8)) == 7
    assert shards.minimax_cuts([5, 5], 8) == [1]


def test_scores_match_the_baseline_and_tell_text_from_noise(docs, spark):
    noise = "".join(draw.choice("bcdfghjklmnpqrstvwxz") for _ in range(len(BASE)))
    scored = docs.select("doc_id", "text").union(spark.createDataFrame([(1000, noise)], "doc_id bigint, text string"))
    rows = {row["doc_id"]: row for row in context_mixing.score_texts(scored).collect()}
    lowered = {k: WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + [None] for k, t in [*enumerate(TEXTS), (1000, noise)]}
    counts = Counter(w for k, words in lowered.items() if zlib.crc32(str(k).encode()) % 5 != 1 for w in words)
    total = sum(counts.values())
    for k, words in lowered.items():
        assert (rows[k]["n_tokens"], rows[k]["train_tokens"]) == (len(words), total)
        assert rows[k]["n_known"] == sum(counts[w] > 0 for w in words)
        expected = sum(log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in words)
        assert rows[k]["base_score"] == pytest.approx(expected)
        assert rows[k]["score"] < 0
    assert rows[0]["score"] > 2 * rows[1000]["score"] / 3


def test_scores_depend_on_the_order_of_words(spark):
    # Made-up texts that repeat one order of words; two held-out ones have it, or the reverse.
    words = [f" {word}" for word in sorted(set(VOCABULARY))[:60]]
    held_out = [k for k in range(100) if not context_mixing.is_training(k)][:2]
    rows = [(k, "".join(words)) for k in range(100) if k != held_out[1]] + [(held_out[1], "".join(words[::-1]))]
    scored = context_mixing.score_texts(spark.createDataFrame(rows, "doc_id bigint, text string"))
    scores = {row["doc_id"]: row["score"] for row in scored.collect()}
    assert scores[held_out[0]] > scores[held_out[1]] / 2


def test_words_are_cut_before_white_space_in_long_texts_too(monkeypatch):
    monkeypatch.setattr(context_mixing, "PIECE_BYTES", 40)
    word = re.compile(rb"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
    texts = [(t or "").encode() for t in TEXTS[:50]] + [b"", b" \n", b"a", b"\0", b"  two  words \t", b"x" * 100 + b" y"]
    packed = pa.chunked_array([pa.array([zstandard.compress(t) for t in texts], pa.binary())])
    found = context_mixing.RankedTexts(packed)
    words = found.words()
    expected = [[*word.findall(text), b""] for text in texts]
    assert found.counts.tolist() == [len(e) for e in expected]
    assert [words[code] for code in found.codes.tolist()] == [w for e in expected for w in e]


def test_a_shared_beginning_is_predicted_once():
    words = [b" station", b" stations", b" stationary", b""]
    letters = context_mixing.letters_of(words)
    beginnings = {(word + b"\0")[: k + 1] for word in words for k in range(len(word) + 1)}
    assert len(letters.data) == len(beginnings)
    assert bytes(letters.data[letters.path]) == b"\0".join(words) + b"\0"
    uses = context_mixing.uses_of(letters, np.array([3, 2, 1, 7]))
    assert uses[letters.path].tolist() == [6] * 8 + [3] + [6] * 8 + [2, 2] + [6] * 8 + [1] * 4 + [7]


def test_counts_of_contexts_stay_apart_however_many_there_are(spark):
    keys = context_mixing.mixed(np.arange(3_000_000, dtype=np.uint64))

    def asked(rows: pa.Table) -> pa.Table:
        block = rows.column("id")[0].as_py()
        return context_counts.ask(keys, np.arange(len(keys)) % 7 + block, block, 5)

    asked = spark.range(2).groupBy("id").applyInArrow(asked, context_counts.ASKED)
    found = context_counts.add_up(asked, lambda keys, uses: uses[None]).where("block = 1").orderBy("bucket").collect()
    counts = context_counts.counts_of([row["counts"] for row in found], 1)[0]
    assert (counts[context_counts.distinct(keys)[1]] == np.arange(len(keys)) % 7 * 2 + 1).all()


def test_places_of_hashes_are_those_of_a_whole_sort():
    for keys in (np.zeros(0, np.uint64), np.array([7], np.uint64), context_mixing.mixed(np.arange(50_000, dtype=np.uint64) % 30_011)):
        for found, expected in zip(context_counts.distinct_hashes(keys), context_counts.distinct(keys)):
            assert found.tolist() == expected.tolist()


def test_saved_tables_leave_no_shuffle_files(spark):
    def on_disk() -> set[str]:
        blocks = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllBlocks()
        return {name for name in blocks.mkString(" ").split() if name.startswith("shuffle_")}

    before = on_disk()
    numbers = saved(spark.range(1000).repartition(5, "id"), "numbers")
    stop = time.monotonic() + 10
    while on_disk() - before and time.monotonic() < stop:
        time.sleep(0.2)
    assert not on_disk() - before
    assert numbers.count() == 1000


def test_few_words_are_remembered_and_hashes_stay_the_same():
    words = WordHashes()
    text = b" ".join(b"%d" % k for k in range(300_000))
    first = words.of(text)
    assert len(words) <= 250_000
    assert (words.of(text) == first).all()


def test_grades_generalise_to_texts_not_rated(spark):
    # Made-up ratings: texts with a rude word are 0, noisy ones 1, others 2.
    def made(k: int) -> tuple[int, str, int]:
        grade = k % 3
        text = prose(40)
        return k, [text + " rudeword " + prose(5), text.replace(" ", "### "), text][grade], grade

    rows = spark.createDataFrame([made(k) for k in range(1500)], "doc_id bigint, text string, grade int").cache()
    model = grading.train(rows, rows.where("doc_id < 1200"), grades=3)
    graded = rows.where("doc_id >= 1200").select("grade", grading.tail_chances(F.col("text"), model, rows).alias("tails")).collect()
    assert sum(round(sum(row["tails"])) == row["grade"] for row in graded) > 0.9 * len(graded)


def test_empty_tables_give_empty_results(nothing, spark):
    word, byte = tokenizer("word_bpe_49k.json"), tokenizer("byte_bpe_50k.json")
    text = F.col("text")
    results = [
        line_rules.judge_lines(nothing), near_duplicates.near_duplicates(nothing), bpe.token_digests(nothing, byte),
        shards.shard(nothing), context_mixing.score_texts(nothing),
        nothing.select(token_counts.count_tokens(text, word), personal_data.find_private(text)),
        nothing.select(contamination.items_in(text, nothing.withColumn("item_id", F.col("doc_id")))),
    ]
    assert [result.count() for result in results] == [0] * len(results)
