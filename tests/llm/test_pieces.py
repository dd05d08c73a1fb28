import os
import random

from sentencepiece import SentencePieceProcessor

from helpdesk_lake.llm import pieces


def test_ids_and_text_equal_those_of_the_library(make_docs, monkeypatch):
    make = random.Random(5)
    # Made-up texts of awkward characters: runs of blanks, marks, control characters, rare scripts.
    parts = [" ", "  ", "▁", "\n", "\t", "\0", "a", "the", "ing", "é", "é", "中文", "🤖", "<s>", "</s>", "<0x41>", " ", "12"]
    texts = ["".join(make.choices(parts, k=make.randrange(30))) for _ in range(300)]
    texts += [None, "", " ", "a ", "the the the", "x" * 5000, " ".join(["word"] * 5000), texts[0]]
    model = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    monkeypatch.setattr(pieces, "PART", 64)
    monkeypatch.setattr(pieces, "REMEMBERED", 50)
    docs = make_docs(*texts)
    rows = {r["doc_id"]: r for r in pieces.decode(pieces.encode(docs)).collect()}
    for i, text in enumerate(texts):
        ids = model.encode(text or "", add_eos=True)
        assert (rows[i]["ids"], rows[i]["decoded"]) == (ids, model.decode(ids)), repr(text)
        assert rows[i]["text"] == text and rows[i]["score"] == "y"
    assert pieces.encode(docs.limit(1), end=False).first()["ids"] == model.encode(texts[0])
    assert pieces.decode(pieces.encode(docs.limit(0))).count() == 0
