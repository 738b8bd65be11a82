"""Token counts against a plain walk through the files."""

import random

import numpy as np

from demandspark.llm.token_counts import count_tokens


def plain_counts(tokens, separator):
    out, start = [], 0
    for i, t in enumerate(tokens):
        if t == separator:
            out.append((len(out), start, i - start, True))
            start = i + 1
    return out + [(len(out), start, len(tokens) - start, False)] * (start < len(tokens))


def test_documents_across_blocks(spark, tmp_path):
    rng = random.Random(1)
    for width in (2, 4):
        folder = tmp_path / str(width)
        folder.mkdir()
        files = {"mixed": [rng.choice([9, 9, *range(100)]) for _ in range(500)], "sparse": [9 if i in (70, 71, 300) else 1 for i in range(400)],
                 "none": [1] * 100, "only": [9] * 33, "exact": [1] * 15 + [9], "empty": []}
        for name, tokens in files.items():
            (folder / name).write_bytes(np.array(tokens, f"<u{width}").tobytes() + (b"\x09" if name == "mixed" else b""))
        got = {name: [] for name in files}
        for r in count_tokens(spark, str(folder), 9, width, block=16).collect():
            got[r.file.rsplit("/", 1)[1]].append(tuple(r)[1:])
        assert {k: sorted(v) for k, v in got.items()} == {k: plain_counts(v, 9) for k, v in files.items()}
