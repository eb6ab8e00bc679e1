"""Test BPE encoding and decoding against the reference ``tokenizers`` library."""

import hashlib
import random
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from panelrisk.llm import jobs
from panelrisk.llm.batches import RaggedArray, unpack_ragged
from panelrisk.llm.bpe import TOKEN_ID, LexiconTokenizer
from panelrisk.llm.merges import Vocabulary
from panelrisk.llm.transducer import Transducer, compile_transducer
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, documents, prose

FRAGMENTS = [
    *" \n\t\x1c\x85\xa0 　'sSt1٣é¡漢🙂!<|",
    "  ",
    "'re",
    "'ll",
    "the",
    "a" * 40,
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(jobs.standard_tokenizer())


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return Vocabulary.load(jobs.standard_tokenizer())


def rows(ragged: RaggedArray) -> list[list[int]]:
    return [
        ragged.values[start:stop].tolist() for start, stop in pairwise(ragged.offsets)
    ]


def reference_token_bytes(tokenizer: Tokenizer, text: str | None) -> bytes:
    return np.array(
        tokenizer.encode(text or "", add_special_tokens=False).ids, TOKEN_ID
    ).tobytes()


@settings(deadline=None, max_examples=300)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), max_size=5
    )
)
@example(texts=[" ", " <|endoftext|>"])
def test_split_and_merge_match_reference_token_ids(library, vocabulary, texts):
    word_indices, words = vocabulary.split(pa.array(texts, pa.string()))
    ids_by_word = rows(vocabulary.merge(words))
    actual = [
        [token_id for index in indices for token_id in ids_by_word[index]]
        for indices in rows(word_indices)
    ]
    assert actual == [
        library.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_pre_tokenization_matches_reference_across_code_points(library, vocabulary):
    characters = [
        chr(code_point)
        for code_point in range(0x40000)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = [
        " ".join(f"a{character}1" for character in batch)
        for batch in batched(characters, 512)
    ]
    word_indices, words = vocabulary.split(pa.array(texts))
    for text, indices in zip(texts, rows(word_indices), strict=True):
        expected = [
            text[start:stop]
            for _, (start, stop) in library.pre_tokenizer.pre_tokenize_str(text)
        ]
        assert words.take(indices).to_pylist() == expected


@settings(deadline=None)
@given(ids=st.lists(st.integers(90, 260) | st.integers(50_250, 50_260)))
def test_decode_matches_reference_for_arbitrary_ids(library, vocabulary, ids):
    decoded = vocabulary.decode(
        RaggedArray(np.array(ids, TOKEN_ID), np.array([0, len(ids)]))
    )
    assert decoded.to_pylist() == [library.decode(ids, skip_special_tokens=False)]


WORDS = st.lists(st.sampled_from([0, 1, 255]), max_size=4).map(bytes)


@given(
    st.dictionaries(
        WORDS, st.lists(st.integers(0, 2), min_size=1, max_size=3).map(tuple)
    ),
    st.lists(WORDS),
)
def test_transducer_matches_dict_lookup(lexicon, extra_words):
    queries = [*lexicon, *extra_words]
    actual = Transducer(compile_transducer(lexicon.items())).look_up(
        unpack_ragged(pa.array(queries, pa.binary()))
    )
    assert rows(actual) == [list(lexicon.get(word, ())) for word in queries]


def test_transducer_shares_common_suffixes():
    stems = {b"walk": 1, b"talk": 2}
    suffixes = {b"ing": 3, b"ed": 4}
    entries = [
        (stem + suffix, (stems[stem], suffixes[suffix]))
        for stem in stems
        for suffix in suffixes
    ]
    assert (
        Transducer(compile_transducer(entries)).arcs == len("wt" "alk" "ing" "ed") + 1
    )


@pytest.mark.parametrize("max_words", [0, 300])
def test_token_ids_are_independent_of_lexicon_size(spark, library, max_words):
    words = prose(random.Random(0), 400_000)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "a<|endoftext|> b<|endoftext|>",
        " ".join(words),
        "".join(words[:9_000]),
        " " * 5_000,
    ]
    docs_df = documents(spark, texts).withColumn("token_ids", lit("clash"))
    tokenizer = LexiconTokenizer.compile(
        docs_df, jobs.standard_tokenizer(), max_words=max_words
    )
    actual = collect_by_id(tokenizer.decode(tokenizer.encode(docs_df)))
    for doc_id, text in enumerate(texts):
        ids = reference_token_bytes(library, text)
        assert [
            actual[doc_id][name] for name in ("token_ids", "n_tokens", "decoded")
        ] == [ids, len(ids) // 4, text or ""]


@pytest.mark.parametrize(
    "data",
    [
        pytest.param(data, marks=pytest.mark.job(jobs.token_digests, data))
        for data in ("small", "empty")
    ],
)
def test_token_digests_job_matches_reference(run, library, data):
    expected = set()
    for doc_id, text in run.source("documents")[["doc_id", "text"]].values:
        ids = reference_token_bytes(library, text)
        expected.add(
            (
                doc_id,
                len(ids) // 4,
                hashlib.sha256(ids).hexdigest(),
                hashlib.sha256(text.encode()).hexdigest(),
            )
        )
    assert set(run.rows.itertuples(index=False)) == expected


def test_round_trip_plan_has_one_python_udf_node(spark, capsys):
    docs_df = documents(spark, ["to be or not to be"])
    LexiconTokenizer.compile(docs_df, jobs.standard_tokenizer()).round_trip(
        docs_df
    ).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.load(
            jobs.standard_tokenizer().replace("byte_bpe_50k", "word_bpe_49k")
        )
