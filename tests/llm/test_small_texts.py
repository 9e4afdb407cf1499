"""Operators against plain Python on small rows; all texts here are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest

from planledger.llm.chat_format import maximal_conversations
from planledger.llm.exact_dedup import exact_duplicates
from planledger.llm.packing import pack, token_pieces
from planledger.llm.pii import PATTERNS, personal_data, shown_spans
from planledger.llm.token_counts import longest_prefix, prefix_token_counts, total_tokens

ODD = ["", None, " ", "  two  spaces  ", "A b", "a B", "Ä b", "ä b", "a b", "tab\t and\n\n line", "x" * 30_000,
       "é " * 4000, "<|endoftext|> here <s>", "▁ sign", "日本語 の 文", "a\x00b", " trailing ", "\n \n  end"]


def docs_of(spark, texts, first=1):
    """Documents with extra columns whose names operators might use themselves."""
    rows = [(first + k, t, None, k, "c") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, id string, keep_id int, label string")


def fold(text):
    return (text or "").translate({c: c + 32 for c in range(65, 91)})


@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_exact_duplicates_match_grouping_by_text(spark, keep):
    texts = ODD + ["a b"] * 40 + ["A B", ""]
    groups = {}
    for k, text in enumerate(texts, 1):
        groups.setdefault(fold(text), []).append(k)
    found = {r["doc_id"]: r for r in exact_duplicates(docs_of(spark, texts), keep=keep).collect()}
    assert len(found) == len(texts)
    for k, text in enumerate(texts, 1):
        same = groups[fold(text)]
        stays = min(same) if keep == "smallest" else max(same)
        assert found[k].asDict() == {"doc_id": k, "keep_id": stays, "group_size": len(same), "kept": k == stays,
                                     "text_sha256": hashlib.sha256(fold(text).encode()).hexdigest()}


def test_token_counts_equal_the_library_at_every_word(spark):
    import sentencepiece
    model = sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    rows = prefix_token_counts(docs_of(spark, ODD)).withColumn("n", total_tokens("tokens")) \
        .withColumn("fits", longest_prefix("ends", "tokens", 5)).collect()
    for row in rows:
        text = ODD[row["doc_id"] - 1] or ""
        assert row["n"] == len(model.encode(text)) and row["n_bytes"] == len(text.encode())
        for end, tokens in [*zip(row["ends"], row["tokens"])][:50]:
            assert len(model.encode(text[:end])) == tokens
        assert row["fits"] == max([0, *(e for e, t in zip(row["ends"], row["tokens"]) if t <= 5)])


def test_packing_is_gapless_complete_and_tight(spark):
    from tokenizers import Tokenizer
    model = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    choose = random.Random(4)
    texts = ODD + [" ".join(choose.choices(["red", "blue", "of", "is", "unheard"], k=choose.randint(1, 90))) for _ in range(400)]
    rows = pack(token_pieces(docs_of(spark, texts), 64), 64).collect()
    pieces, places = {}, {}
    for r in rows:
        pieces.setdefault(r["doc_id"], []).append(r)
        places.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    assert len(pieces) == len(texts)
    for k, text in enumerate(texts, 1):
        ids = np.array([*model.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        at = 0
        for number, r in enumerate(sorted(pieces[k], key=lambda r: r["piece"])):
            assert (r["piece"], r["start"]) == (number, at) and (number == 0 or r["length"] == 64)
            assert r["ids_crc32"] == zlib.crc32(ids[at: at + r["length"]].tobytes())
            at += r["length"]
        assert at == len(ids)
    for inside in places.values():
        end = 0
        for offset, length in sorted(inside):
            assert offset == end
            end += length
        assert end <= 64
    assert len(places) <= -(-sum(r["length"] for r in rows) // 64) + 1


def luhn(digits):
    return sum(d if k % 2 == 0 else sum(divmod(2 * d, 10)) for k, d in enumerate(map(int, reversed(digits)))) % 10 == 0


def base_spans(text):
    """The fixed forms, stated as plain patterns."""
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
             "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    found = []
    for kind, pattern in plain.items():
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": True, "ip": all(int(p) <= 255 for p in m[0].split(".") if kind == "ip"),
                    "card": 16 <= len(digits) <= 19 and luhn(digits), "phone": 8 <= len(digits) <= 15}[kind]:
                found.append(f"{kind}:{m.start()}:{m.end()}")
    return ",".join(found)


def test_personal_data_equals_plain_patterns(spark):
    # Invented addresses and numbers, some broken on purpose.
    parts = ["a.b@c.example", "x@y", "@z.example", "q@w.e.r@t.y", "1.2.3.4", "001.2.3.256", "300.1.1.1", "1.2.3.4.5.6.7.8", "4111 1111 1111 1111",
             "4111-1111-1111-1112", "+1 (586) 555-8430", "+12", "+49.30.1234567", "é", "日", "\n", " ", " ", "7", "1" * 16, "0" * 16, "+", "-", "."]
    choose = random.Random(9)
    texts = ODD + ["".join(choose.choices(parts, k=choose.randint(1, 12))) for _ in range(600)] + ["9" * 50_000, "a" * 50_000 + "@"]
    found = personal_data(docs_of(spark, texts)).select("doc_id", shown_spans(*PATTERNS).alias("spans")).collect()
    assert {r["doc_id"]: r["spans"] for r in found} == {k: base_spans(t) for k, t in enumerate(texts, 1)}


def test_identifiers_behind_trusted_words_are_found(spark):
    # Invented member numbers: most entries after "member:" are mail addresses, the last one is new.
    texts = [f"word member: user{k}@mail.example end" for k in range(30)] + ["word member: XK-20441-B end", "the year 20441 ends"]
    found = {r["doc_id"]: [s["hit"] for s in r["id"]] for r in personal_data(docs_of(spark, texts)).select("doc_id", "id").collect()}
    assert found[31] == ["XK-20441-B"] and found[32] == [] and found[1] == []


def found_ids(spark, texts):
    rows = personal_data(docs_of(spark, texts)).select("doc_id", "id").collect()
    return {r["doc_id"] - 1: [s["hit"] for s in r["id"]] for r in rows if r["id"]}


def test_seeds_written_in_groups_make_words_trusted(spark):
    # Invented phone and card numbers; the last ones are unknown forms behind the same words.
    texts = [f"Tel: +49 30 {k}55501 end" for k in range(10, 30)] + [f"card +1 (017) 555-77{k} end" for k in range(10, 30)]
    texts += ["Tel: 030 5550199 end", "Tel: (030) 555 0199.", "card 55-501-99, end", "Tel: 12 end", "year 5550199 end"]
    assert found_ids(spark, texts) == {40: ["030 5550199"], 41: ["(030) 555 0199"], 42: ["55-501-99"]}


def test_identifiers_make_further_words_trusted(spark):
    # Invented numbers: "member:" is known by mail addresses, "passport" by members' numbers, "visa" by passports'.
    texts = [f"member: user{k}@mail.example end" for k in range(60)]
    texts += [f"member: XK-204{k} end. passport XK-204{k}." for k in range(10, 20)]
    texts += [f"passport PP-{k}-771 end" for k in range(10, 12)] + [f"visa XK-204{k}, end" for k in range(10, 15)] + ["visa VV-90210"]
    # Half of what follows "about" is known, which is too little.
    texts += [f"about a{k}@mail.example or about {k}00-777 end" for k in range(10, 30)]
    found = found_ids(spark, texts)
    assert [found.pop(k) for k in range(60, 70)] == [[f"XK-204{k}"] * 2 for k in range(10, 20)]
    assert found == {70: ["PP-10-771"], 71: ["PP-11-771"], **{72 + k: [f"XK-204{10 + k}"] for k in range(5)}, 77: ["VV-90210"]}


def test_snapshots_give_way_to_the_longest_conversation(spark):
    # Invented chat turns.
    a = [("user", "hi"), ("assistant", "hello"), ("user", "more"), (None, None)]
    logs = {1: a[:1], 2: a[:2], 3: a, 4: a, 5: [*a[:2], ("user", "other")], 6: [("user", "<|im_end|>")], 7: [("assistant", "hi")]}
    rows = [(c, k, r, t, "x") for c, turns in logs.items() for k, (r, t) in enumerate(turns)]
    turns = spark.createDataFrame([*rows, rows[0], (None, 0, "user", "lost", "x")], "conv_id long, turn long, role string, text string, place string")
    found = {r["conv_id"]: r for r in maximal_conversations(turns).collect()}
    assert {k: (r["n_turns"], r["n_copies"]) for k, r in found.items()} == {3: (4, 2), 5: (3, 1), 6: (1, 1), 7: (1, 1)}
    assert found[6]["text"] == "<|im_start|>user\n<im_end><|im_end|>\n"
    assert found[3]["text"].endswith("<|im_start|>user\nmore<|im_end|>\n<|im_start|>unknown\n<|im_end|>\n")


def test_empty_tables_give_empty_results(spark):
    none = docs_of(spark, [""]).limit(0)
    assert exact_duplicates(none).count() == 0
    assert prefix_token_counts(none).count() == 0
    assert pack(token_pieces(none, 64), 64).count() == 0
    assert personal_data(none).count() == 0
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert maximal_conversations(turns).count() == 0
