"""Token ids and token counts of whole texts, encoding each distinct piece of text once.

Both kinds of tokenizer treat the pieces between certain places of a text
independently. Texts are cut there, the distinct pieces go through the
tokenizer library, and the results are put together per text.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shotlake.llm.text_batches import slices

SLICE_BYTES = 4 << 20
CUT = "\x1f"
MARK = "\u2581"  # how SentencePiece writes a space
#: Pieces kept between batches in one worker process, at most twice as many.
CACHED_PIECES = 150_000
#: Characters of the Unicode property White_Space, as the tokenizers' patterns use it.
WHITE_SPACE = r"\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
#: The split pattern of the word-end vocabulary; letters never share a match with other characters.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


def cut_pieces(marked: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Distinct pieces of texts marked with ``CUT``, the piece numbers in order, and each text's range of them."""
    lists = pc.split_pattern(marked, CUT)
    coded = lists.flatten().dictionary_encode()
    bounds = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy())])
    return coded.dictionary.to_numpy(zero_copy_only=False).tolist(), coded.indices.to_numpy(), bounds


class PieceCache:
    """Results per piece, kept over batches; those not asked for in a while are forgotten."""

    def __init__(self, compute):
        self.compute, self.recent, self.older = compute, {}, {}

    def __call__(self, pieces: list[str]) -> list:
        if len(self.recent) > CACHED_PIECES:
            self.recent, self.older = {}, self.recent
        recent, older = self.recent, self.older
        missing = [p for p in pieces if p not in recent]
        if older and missing:
            recent.update((p, older[p]) for p in missing if p in older)
            missing = [p for p in missing if p not in older]
        if missing:
            recent.update(zip(missing, self.compute(missing)))
        return [recent[p] for p in pieces]


class IdEncoder:
    """Ids by the ``tokenizers`` library without added special tokens."""

    #: A space and then printable characters up to U+00FF: no tokenizer step changes their length in UTF-8.
    PLAIN = re.compile("\x20[\x21-\x7e\xa1-\xff]+")

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as f:
            form = json.load(f)
        self.special = re.compile("|".join(re.escape(t["content"]) for t in form["added_tokens"]) or "(?!)")
        self.cuttable = self._cuts_at_spaces(form)
        vocabulary = self.tokenizer.get_vocab()
        self.widths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, i in vocabulary.items():
            self.widths[i] = len(token.removesuffix("</w>"))
        self.keeps_space = int(self.widths[self._library([" a"])[0]].sum()) == 2
        self.cache = PieceCache(self._encode_pieces)

    @staticmethod
    def _cuts_at_spaces(form: dict) -> bool:
        """Whether no token spans the place before white space, or between a letter and a punctuation mark."""
        pre, normalizer = form.get("pre_tokenizer") or {}, form.get("normalizer")
        plain = all(not (t["lstrip"] or t["rstrip"] or t["single_word"] or t["normalized"]) for t in form["added_tokens"])
        if pre.get("type") == "ByteLevel":
            return plain and normalizer is None and pre.get("use_regex", True) and not pre.get("add_prefix_space")
        steps = pre.get("pretokenizers") or [{}]
        known = {"NFC", "Replace", "Lowercase"} >= {n["type"] for n in (normalizer or {}).get("normalizers", [])}
        return plain and known and steps[0].get("pattern") == {"Regex": WORD_PATTERN}

    def _library(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """Ids of each piece as bytes; plain ones are joined, because long texts encode faster."""
        out: dict[str, bytes] = {}
        plain = [p for p in pieces if self.PLAIN.fullmatch(p)]
        if self.special.search(CUT.join(plain)):
            plain = [p for p in plain if not self.special.search(p)]
        for at in range(0, len(plain), 50_000):
            part = plain[at:at + 50_000]
            ids = np.concatenate(self._library(["".join(part[i:i + 500]) for i in range(0, len(part), 500)]))
            ends = np.cumsum(pc.binary_length(pa.array(part)).to_numpy().astype(np.int64) - (not self.keeps_space))
            token_ends = np.cumsum(self.widths[ids])
            stops = np.searchsorted(token_ends, ends)
            if token_ends[-1] == ends[-1] and (token_ends[stops] == ends).all():
                flat, bounds = ids.tobytes(), [0, *(4 * stops + 4).tolist()]
                out.update((p, flat[a:b]) for p, a, b in zip(part, bounds, bounds[1:]))
        rest = [p for p in pieces if p not in out]
        out.update((p, ids.tobytes()) for p, ids in zip(rest, self._library(rest)))
        return [out[p] for p in pieces]

    def _whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        found = self._library(texts.to_pylist())
        return np.concatenate([np.zeros(0, np.uint32), *found]), np.concatenate([[0], np.cumsum([len(x) for x in found])]).astype(np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all ``texts`` (no NULLs) in a row and the bounds of each text in them."""
        if not self.cuttable or pc.any(pc.match_substring(texts, CUT)).as_py():
            return self._whole(texts)
        marked = texts
        for space in " \n":
            marked = pc.replace_substring(marked, space, CUT + space)
        marked = pc.replace_substring_regex(marked, f"([{WHITE_SPACE}]){CUT}", r"\1")
        marked = pc.replace_substring_regex(marked, r"(\p{L})([.,:;!?])", rf"\1{CUT}\2")
        # The only letter whose lower case ends in a mark that joins the punctuation after it.
        dotted = pc.match_substring(texts, "\u0130")
        if pc.any(dotted).as_py():
            marked = pc.if_else(dotted, texts, marked)
        pieces, codes, bounds = cut_pieces(marked)
        found = self.cache(pieces)
        lengths = np.fromiter(map(len, found), np.int64, len(found)) // 4
        flat = np.frombuffer(b"".join(found), np.uint32)
        starts, counts = (np.cumsum(lengths) - lengths)[codes], lengths[codes]
        ends = np.concatenate([[0], np.cumsum(counts)])
        at = np.arange(ends[-1]) + np.repeat(starts - ends[:-1], counts)
        return flat[at], ends[bounds]


class PieceCounter:
    """Token counts by a SentencePiece model, most words without running it.

    Beforehand, every vocabulary string that stands for a word start and
    encodes alone as one token is found. Words among them count one; the
    model merges only the others, once each.
    """

    def __init__(self, path: str):
        import sentencepiece

        from sentencepiece import sentencepiece_model_pb2

        self.model = model = sentencepiece.SentencePieceProcessor(model_file=path)
        form = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as f:
            form.ParseFromString(f.read())
        spaces = form.normalizer_spec
        pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        # A token with a space mark after another character could span two words.
        self.cuttable = (spaces.name == "identity" and spaces.add_dummy_prefix and not spaces.remove_extra_whitespaces
                         and not any(MARK in p.lstrip(MARK) for p in pieces))
        words = [p[1:] for p in pieces if p[0] == MARK and p.strip(MARK)]
        self.one_token = dict.fromkeys((" " + w for w, ids in zip(words, model.encode(words)) if len(ids) == 1), 1)
        self.cache = PieceCache(self._merge)

    def _merge(self, pieces: list[str]) -> list[int]:
        """Counts of pieces that begin with a space, which the model itself puts before every text."""
        rest = [p for p in pieces if p not in self.one_token]
        merged = dict(zip(rest, map(len, self.model.encode([p[1:] for p in rest], num_threads=1))))
        return [self.one_token.get(p) or merged[p] for p in pieces]

    def count(self, texts: pa.Array) -> np.ndarray:
        """Tokens of each of ``texts`` (no NULLs)."""
        if not self.cuttable or pc.any(pc.match_substring(texts, CUT)).as_py():
            return np.array([len(x) for x in self.model.encode(texts.to_pylist(), num_threads=1)], np.int64)
        spaced = pc.binary_join_element_wise("", pc.replace_substring(texts, MARK, " "), " ")
        marked = pc.replace_substring_regex(pc.replace_substring(spaced, " ", CUT + " "), f" {CUT}", " ")
        pieces, codes, bounds = cut_pieces(marked)
        counts = np.array([1 if p == " " else len(p) and n for p, n in zip(pieces, self.cache(pieces))], np.int64)
        sums = np.concatenate([[0], np.cumsum(counts[codes])])
        return np.where(pc.binary_length(texts).to_numpy() > 0, np.diff(sums[bounds]), 0)


@lru_cache(maxsize=2)
def id_encoder(path: str) -> IdEncoder:
    """The encoder of this worker process."""
    return IdEncoder(path)


@lru_cache(maxsize=2)
def piece_counter(path: str) -> PieceCounter:
    """The counter of this worker process."""
    return PieceCounter(path)


def encode_texts(path: str, texts: pa.Array, most: int = SLICE_BYTES):
    """Parts of ``texts`` (NULL as empty) of about ``most`` bytes with their ids and bounds."""
    for part in slices(texts, most):
        yield part, *id_encoder(path).encode(part)
