"""Piece vocabularies of SentencePiece model files."""

from __future__ import annotations

import math
from functools import lru_cache

import sentencepiece

ZIPF_OFFSET = 10.0
UNKNOWN_PENALTY = 10.0


def model_bytes(model_file: str) -> bytes:
    """The content of a model file, read where the job is defined so that executors need no copy of the file."""
    with open(model_file, "rb") as file:
        return file.read()


class Pieces:
    """Surfaces, ids and log probabilities of one vocabulary.

    ``scores`` maps each surface, with real spaces, to its natural log probability. Unigram models store these.
    BPE models store the negative rank of each merge instead; a piece of rank r then has about the probability
    1 / (r + 10), normalized over the vocabulary, as word pieces follow Zipf's law. Control and byte pieces have
    no surface. ``tree`` holds the surfaces by character; a node keeps the score and id of the surface that ends
    there under key 0.
    """

    def __init__(self, model: bytes):
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = processor.get_piece_size()
        stored = [processor.get_score(i) for i in range(size)]
        named = [i for i in range(size) if not (processor.is_control(i) or processor.is_unknown(i)
                                                or processor.is_unused(i) or processor.is_byte(i))]
        ranked = all(float(stored[i]).is_integer() for i in named)
        weights = {i: 1 / (ZIPF_OFFSET + min(-stored[i], size)) if ranked else math.exp(stored[i]) for i in named}
        total = math.log(sum(weights.values()))
        self.surfaces = {i: processor.id_to_piece(i).replace("▁", " ") for i in named}
        self.ids = {s: i for i, s in self.surfaces.items()}
        self.scores = {s: math.log(weights[i]) - total for i, s in self.surfaces.items()}
        self.byte_ids = [processor.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.longest = max(map(len, self.ids))
        self.unknown = min(self.scores.values()) - UNKNOWN_PENALTY
        self.tree: dict = {}
        for surface, piece in self.ids.items():
            node = self.tree
            for character in surface:
                node = node.setdefault(character, {})
            node[0] = (self.scores[surface], piece)
        #: whether a space only ever starts a piece, so that no piece reaches from one word into the next
        self.word_bound = all(" " not in s.lstrip(" ") for s in self.ids)
        self.processor = processor


@lru_cache(maxsize=2)
def load_pieces(model: bytes) -> Pieces:
    return Pieces(model)
