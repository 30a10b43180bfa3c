"""Byte-pair encoding through a table of distinct words.

A byte-pair tokenizer works word by word, so a text's ids are its words' ids
one after another. Here the words of many texts are split at once, every
distinct word is encoded a single time, and the ids are put back by position.
"""

from __future__ import annotations

import json
import unicodedata
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

from genmix.llm.hashing import prefix_sums, span_hashes

LETTER, NUMBER, OTHER, SPACE, BREAK = range(5)
# Characters with the Unicode property White_Space.
WHITE_SPACE = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
               0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
# Lone surrogates never occur in UTF-8 text: the last one ends a text, the
# first ones stand for special tokens.
END, FIRST_SPECIAL = 0xDFFF, 0xD800
# Words kept in a worker's table before it is started anew, which bounds its memory.
TABLE_WORDS = 500_000
ENCODED_WORDS = 4096  # new words that are encoded at a time


@lru_cache(1)
def character_classes() -> np.ndarray:
    """Class of every code point: letter, number, white space, other, or break."""
    kinds = {"L": LETTER, "N": NUMBER}
    classes = np.fromiter((kinds.get(unicodedata.category(chr(i))[0], OTHER)
                           for i in range(0x110000)), np.uint8, 0x110000)
    classes[WHITE_SPACE] = SPACE
    classes[0xD800:0xE000] = BREAK
    return classes


@lru_cache(1)
def lower_case() -> np.ndarray:
    """Lower-case code point of every code point whose lower case is one character."""
    lowered = (chr(i).lower() for i in range(0x110000))
    return np.fromiter((ord(x) if len(x) == 1 else i for i, x in enumerate(lowered)),
                       np.uint32, 0x110000)


class WordTable:
    """Encodes texts with a ``tokenizers`` file of one of two byte-pair kinds.

    The kind is read from the file: words with an end mark (lower case, white
    space dropped) or byte-level words that keep the blank before them.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            stated = json.load(f)
        self.tokenizer = Tokenizer.from_file(path)
        self.drops_space = bool(stated["model"].get("end_of_word_suffix"))
        self.specials = {x["content"]: x["id"] for x in stated["added_tokens"]}
        self.clear()

    def clear(self) -> None:
        self.hashes = np.zeros(0, np.uint64)  # of the known words, in order
        self.places = np.zeros(0, np.int32)   # each one's first id in ids
        self.counts = np.zeros(0, np.int32)   # how many ids it has
        self.ids = np.zeros(0, np.int32)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, and n + 1 offsets."""
        codes = self._codes(texts)
        starts, ends = self._words(codes)
        hashes = span_hashes(prefix_sums(codes), starts, ends)
        distinct, first, word = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.hashes) > TABLE_WORDS:
            self.clear()
        new = ~np.isin(distinct, self.hashes, assume_unique=True)
        self._learn(codes, distinct[new], starts[first[new]], ends[first[new]])
        at = np.searchsorted(self.hashes, distinct)
        counts = self.counts[at][word]
        after = np.concatenate([[0], np.cumsum(counts)])
        ids = self.ids[np.repeat(self.places[at][word] - after[:-1], counts)
                       + np.arange(after[-1])]
        text_ends = np.flatnonzero(codes == END)
        return ids, np.concatenate([[0], after[np.searchsorted(starts, text_ends)]])

    def _codes(self, texts: list[str]) -> np.ndarray:
        """Code points of the normalised texts, each followed by END."""
        whole = chr(END).join(texts) + chr(END)
        for k, content in enumerate(self.specials):
            if content in whole:
                whole = whole.replace(content, chr(FIRST_SPECIAL + k))
        if self.drops_space:
            whole = unicodedata.normalize("NFC", whole)
            if "İ" in whole:  # its lower case has two characters
                whole = whole.replace("İ", "i̇")
        codes = np.frombuffer(whole.encode("utf-32-le", "surrogatepass"), np.uint32)
        return lower_case()[codes] if self.drops_space else codes

    def _words(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and end position of every word that gets ids, in order."""
        kind = character_classes()[codes]
        begins = np.ones(len(codes) + 1, bool)
        begins[1:-1] = (kind[1:] != kind[:-1]) | (kind[1:] == BREAK)
        if self.drops_space:
            begins[:-1] |= kind == NUMBER  # every digit is a word
        else:
            # The last white space before a word is split off; a blank joins the word.
            last = np.flatnonzero((kind[:-1] == SPACE) & (kind[1:] < SPACE))
            begins[last] = True
            begins[last[codes[last] == 32] + 1] = False
        self._join_contractions(codes, kind, begins)
        edges = np.flatnonzero(begins)
        starts, ends = edges[:-1], edges[1:]
        kept = codes[starts] != END
        if self.drops_space:
            kept &= kind[starts] != SPACE
        return starts[kept], ends[kept]

    def _join_contractions(self, codes, kind, begins) -> None:
        """A lone apostrophe forms a word with s, t, m, d, re, ve or ll after it."""
        p = np.flatnonzero(codes[:-2] == ord("'"))
        p = p[begins[p] & (kind[p + 1] == LETTER)]
        one, two = codes[p + 1], codes[p + 2]
        short = np.isin(one, [ord(c) for c in "stmd"])
        long = np.zeros(len(p), bool)
        for a, b in ("re", "ve", "ll"):
            long |= (one == ord(a)) & (two == ord(b))
        begins[p[short | long] + 1] = False
        begins[p[short] + 2] = True
        begins[p[long] + 3] = True

    def _learn(self, codes, hashes, starts, ends) -> None:
        """Encode new words and add them to the table."""
        if not len(hashes):
            return
        values = list(self.specials.values())
        words = [codes[a:b].tobytes().decode("utf-32-le", "surrogatepass")
                 for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
        special = {i: values[ord(w) - FIRST_SPECIAL] for i, w in enumerate(words)
                   if len(w) == 1 and FIRST_SPECIAL <= ord(w) < END}
        for i in special:
            words[i] = ""
        ids, owner = [], []
        for first in range(0, len(words), ENCODED_WORDS):
            found = self.tokenizer.encode(words[first:first + ENCODED_WORDS], is_pretokenized=True,
                                          add_special_tokens=False)
            ids.append(np.array(found.ids, np.int32))
            owner.append(np.array(found.word_ids, np.int64) + first)
        ids, owner = np.concatenate(ids), np.concatenate(owner)
        if special:
            ids = np.concatenate([ids, np.array(list(special.values()), np.int32)])
            owner = np.concatenate([owner, np.array(list(special), np.int64)])
            order = np.argsort(owner, kind="stable")
            ids, owner = ids[order], owner[order]
        counts = np.bincount(owner, minlength=len(words))
        places = len(self.ids) + np.cumsum(counts) - counts
        at = np.searchsorted(self.hashes, hashes)  # the new hashes are in order as well
        self.hashes = np.insert(self.hashes, at, hashes)
        self.places = np.insert(self.places, at, places)
        self.counts = np.insert(self.counts, at, counts)
        self.ids = np.concatenate([self.ids, ids])


@lru_cache(4)
def word_table(path: str) -> WordTable:
    """The table of this worker process for a tokenizer file."""
    return WordTable(path)
