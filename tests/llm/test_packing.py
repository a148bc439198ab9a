import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from tagweave.llm import packing

RNG = random.Random(12)


def test_open_sequences_take_the_best_fit_and_close_the_fullest():
    for most in (1, 3, 50):
        sequences, space, open_ones = packing.OpenSequences(100, most), {}, []
        for _ in range(2000):
            length = RNG.randrange(1, 101)
            fitting = [space[s] for s in open_ones if space[s] >= length]
            number, offset = sequences.place(length)
            assert 100 - offset == (min(fitting) if fitting else 100)
            assert (number in open_ones) == bool(fitting) and space.get(number, 100) == 100 - offset
            space[number] = 100 - offset - length
            open_ones = [s for s in {*open_ones, number} if space[s]]
            if len(open_ones) > most:
                least = min(space[s] for s in open_ones)
                fullest = [s for s in open_ones if space[s] == least]
                # Of equally full ones any may close: the one that the sequences no longer hold.
                held = sequences.by_space[least]
                open_ones.remove(next(s for s in fullest if s not in held))


@pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR names no folder")
def test_packed_pieces_are_whole_documents_without_gaps(spark):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)
    odd = [None, "", "word " * 5000, "x" * 3000, "<|ENDOFTEXT|> a<|endoftext|>"]
    texts = odd + [" ".join(RNG.choice(["river", "house", "Él", "12"]) for _ in range(RNG.randrange(90))) for _ in range(300)]
    rows = [(i if i else None, text, "x") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows + rows[5:6], "doc_id int, text string, length string")
    packed = packing.pack(packing.cut_documents(docs.repartition(3), vocabulary, 128), 128).toPandas()
    tokenizer = Tokenizer.from_file(vocabulary)
    for i, text in enumerate(texts):
        own = packed[packed.doc_id == i] if i else packed[packed.doc_id.isna()]
        own = own.sort_values(["piece", "sequence_id"])
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        own = own.drop_duplicates("piece") if i == 5 else own
        assert np.frombuffer(b"".join(own.ids), "<u4").tolist() == ids
        assert own.piece.tolist() == list(range(len(own))) and own.start.tolist() == [128 * p for p in own.piece]
        assert own.length.tolist() == [len(x) // 4 for x in own.ids] and (own.length[:-1] == 128).all()
    packed = packed.sort_values(["sequence_id", "offset"])
    ends = packed.groupby("sequence_id").length.cumsum()
    assert (packed.offset == ends - packed.length).all() and ends.max() <= 128
    assert packed.sequence_id.nunique() <= 1.02 * packed.length.sum() / 128 + 1
    assert packing.pack(packing.cut_documents(docs.limit(0), vocabulary)).count() == 0
