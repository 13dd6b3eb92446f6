"""Test that operators that assign ids within a task return the same results when every task fails once and retries."""

import sys

from pyspark import TaskContext, cloudpickle

from barsmith.llm.layout.encoder import Encoder, vocabulary_path
from barsmith.llm.layout.packing import pack_documents
from barsmith.llm.layout.token_store import FileLayout, write_token_store
from tests.llm.corpora import create_corpus, generate_text

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class DyingEncoder(Encoder):
    slices = 0

    def encode(self, texts):
        self.slices += 1
        if self.slices == 3 and TaskContext.get().attemptNumber() == 0:
            raise OSError("task lost")
        return super().encode(texts)


def test_packing_and_token_store_are_deterministic_across_task_retries(
    cramped, tmp_path
):
    docs = create_corpus(
        cramped, [generate_text(seed, seed % 90) for seed in range(400)]
    )
    results = []
    for encoder_cls in (Encoder, DyingEncoder):
        encoder = encoder_cls(cramped, vocabulary_path("byte_bpe_50k.json"), end_id=2)
        store = write_token_store(
            docs, f"{tmp_path}/{encoder_cls.__name__}", encoder, FileLayout(files=2)
        )
        pieces = pack_documents(docs, encoder, capacity=256, lanes=2)
        results.append((sorted(store.documents().collect()), sorted(pieces.collect())))
    assert results[0] == results[1]
