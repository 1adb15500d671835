"""Build the skip-chain graph for a batch of texts: token features, edges between adjacent tokens, and skip edges.

A token is a run of letters and digits. A lowercase word with no cue and no similar mention is always labelled
non-PII. About one token in ten remains as a node; the others only contribute to their neighbours' features.
"""

from collections.abc import Sequence
from functools import cache
from typing import NamedTuple

import numpy as np

from tickloom.llm import arrays
from tickloom.llm.skip_chain import Graph

# Context words that help classify adjacent tokens. The first six classes are cues for the token that follows.
WORD_CLASSES = {
    "title": "mr mrs ms miss dr prof professor herr frau mme mlle monsieur madame señor señora sra",
    "greeting": "dear hello hi regards sincerely",
    "naming": "name named surname author signed patient",
    "secret": "password passwd passphrase pwd token secret key apikey bearer passwort contraseña",
    "number": "phone telephone tel mobile fax call account passport ssn iban pin telefon teléfono",
    "speech": "said says wrote writes asked replied",
    "filler": "is was number no me at on",
    "function": "the a an and or but of in to for with by from this that it he she we they you i my our your all",
}
_ORDINARY, _TITLE, _GREETING, _NAMING, _SECRET, _NUMBER, _SPEECH, _FILLER, _FUNCTION = (
    range(len(WORD_CLASSES) + 1)
)
# Token shapes. The last two mix digits and letters, without and with uppercase letters respectively.
_LOWER_CASE, _CAPITALISED, _INITIAL, _CAPITALS, _DIGITS, _MIXED, _MIXED_CAPITALS = (
    range(7)
)
# Gap types between two tokens: one punctuation mark, one space, ". ", ") ", a gap with ":" or "=", or anything else.
_GLUE, _SPACE, _FULL_STOP, _BRACKET, _ASSIGNMENT, _APART = range(6)
# Edges between adjacent tokens use their gap type (up to _BRACKET) as the edge kind. Skip edges add two more kinds.
_SAME, _SIMILAR = _BRACKET + 1, _BRACKET + 2
NUM_EDGE_KINDS = _SIMILAR + 1

_LENGTH_BIN_EDGES = (3, 5, 8, 12, 20)
_CLASSES = _FUNCTION + 1
_SHAPES = _MIXED_CAPITALS + 1
_GAPS = _APART + 1
# Cardinality of each property that is crossed with the token shape to form a feature.
_PROPERTY_CARDINALITIES = (
    len(_LENGTH_BIN_EDGES) + 1,
    _CLASSES,
    _CLASSES,
    _CLASSES * _GAPS,
    _GAPS,
    2,
    2,
)
NUM_FEATURES = _SHAPES * sum(_PROPERTY_CARDINALITIES)
_SHORTEST_MENTION = 3
_LONGEST_GAP = 5
_MOST_FILLERS = 2
_LONG_PHRASE = 6
_POSITION_WEIGHTS = (
    np.random.default_rng(0).integers(1 << 63, size=256, dtype=np.uint64) | 1
)

# Lookup tables indexed by cue class and gap type: whether the next token is a likely name, or a secret or number.
_ANNOUNCES_NAME, _ANNOUNCES_CODE = np.zeros((2, _CLASSES, _GAPS), bool)
_ANNOUNCES_NAME[[_TITLE, _GREETING, _NAMING, _SPEECH], _SPACE] = True
_ANNOUNCES_NAME[[_TITLE, _GREETING, _NAMING], [_FULL_STOP, _APART, _ASSIGNMENT]] = True
_ANNOUNCES_CODE[[_SECRET, _NUMBER]] = True


class Nodes(NamedTuple):
    """Per-node arrays: the text's row index, offsets in that text, and whether it directly follows the previous node."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    follows: np.ndarray


class _Tokens:
    """The tokens of a batch of texts. Tokens with the same ``key`` are equal ignoring case and accents."""

    def __init__(self, texts: Sequence[str]):
        self.codes, self.offsets = arrays.code_points(texts)
        tables = arrays.character_tables()
        char_classes = tables.classes[self.codes]
        char_indices = np.flatnonzero(char_classes)
        run_starts, self.length = arrays.runs(
            arrays.changes(char_indices - np.arange(len(char_indices)))
        )
        self.start = char_indices[run_starts]
        self.end = self.start + self.length
        self.row = np.repeat(
            np.arange(len(texts)), np.diff(np.searchsorted(self.start, self.offsets))
        )
        pos_in_token = (char_indices - np.repeat(self.start, self.length)).astype(
            np.uint8
        )
        self.key = np.add.reduceat(
            tables.plain[self.codes[char_indices]] * _POSITION_WEIGHTS[pos_in_token],
            run_starts,
        )

        flags = np.bitwise_or.reduceat(char_classes, self.start) & (
            arrays.LETTER | arrays.DIGIT
        )
        all_upper = flags == arrays.UPPER
        starts_upper = char_classes[self.start] == arrays.UPPER
        self.shape = np.select(
            [
                (flags > arrays.DIGIT) & (flags & arrays.UPPER > 0),
                flags > arrays.DIGIT,
                flags == arrays.DIGIT,
            ],
            [_MIXED_CAPITALS, _MIXED, _DIGITS],
            np.select(
                [all_upper & (self.length == 1), all_upper, starts_upper],
                [_INITIAL, _CAPITALS, _CAPITALISED],
            ),
        )

    def gaps(self) -> np.ndarray:
        """Return the gap type between each token and the previous one."""
        width = self.start - np.concatenate([[0], self.end])[:-1]
        gaps = np.full(len(width), _SPACE)
        non_space = np.flatnonzero(
            (width != 1) | (self.codes[self.start - 1] != ord(" "))
        )
        width = width[non_space]
        lookback = np.arange(1, _LONGEST_GAP + 1)[:, None]
        gap_codes = np.where(
            lookback <= width,
            self.codes.take(self.start[non_space] - lookback, mode="clip"),
            0,
        )

        def contains_any(characters: str) -> np.ndarray:
            return np.isin(gap_codes, [ord(character) for character in characters]).any(
                axis=0
            )

        is_break = contains_any("\n\r\t") | (width > _LONGEST_GAP)
        is_spaced = (width == 2) & contains_any(" ")
        gaps[non_space] = np.select(
            [
                is_break,
                contains_any(":="),
                width == 1,
                is_spaced & contains_any("."),
                is_spaced & contains_any(")"),
            ],
            [_APART, _ASSIGNMENT, _GLUE, _FULL_STOP, _BRACKET],
            _APART,
        )
        return gaps

    def before(self, values: np.ndarray) -> np.ndarray:
        """Lag ``values`` by one token, using 0 for the first token of each text."""
        return np.roll(values, 1) * ~arrays.changes(self.row)

    def word_classes(self) -> np.ndarray:
        keys, classes = _build_word_class_lookup()
        indices = np.searchsorted(keys[:-1], self.key)
        return np.where(keys[indices] == self.key, classes[indices], _ORDINARY)


@cache
def _build_word_class_lookup() -> tuple[np.ndarray, np.ndarray]:
    lexicon = _Tokens(list(WORD_CLASSES.values()))
    order = np.argsort(lexicon.key)
    return lexicon.key[order], lexicon.row[order] + 1


def _build_skip_edges(
    tokens: _Tokens, is_cued: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Build edges to each mention of a token from the nearest cued mentions before and after it in the same text.

    This gives at most two edges per token, whereas linking every pair of mentions would be quadratic. A word that
    also appears in lowercase in the text, except as a handle after "@", is treated as common and gets no edges.
    """
    mentions = np.flatnonzero(
        np.isin(tokens.key, tokens.key[is_cued]) & (tokens.length >= _SHORTEST_MENTION)
    )
    mentions = mentions[np.argsort(tokens.key[mentions], kind="stable")]
    group_ids = np.cumsum(
        arrays.changes(tokens.key[mentions]) | arrays.changes(tokens.row[mentions])
    )
    is_common = (tokens.shape[mentions] == _LOWER_CASE) & (
        tokens.codes[tokens.start[mentions] - 1] != ord("@")
    )
    is_rare = ~np.isin(group_ids, group_ids[is_common])
    mentions = mentions[is_rare]
    group_ids = group_ids[is_rare]
    indices = np.arange(len(mentions))
    cued = np.flatnonzero(is_cued[mentions])
    uncued = np.flatnonzero(~is_cued[mentions])
    heads = np.concatenate([indices, uncued])
    nearest = np.concatenate(
        [np.searchsorted(cued, indices) - 1, np.searchsorted(cued, uncued)]
    )
    in_bounds = (nearest >= 0) & (nearest < len(cued))
    tails = cued[nearest[in_bounds]]
    heads = heads[in_bounds]
    same_group = group_ids[tails] == group_ids[heads]
    return mentions[tails[same_group]], mentions[heads[same_group]]


def build_graph(texts: Sequence[str]) -> tuple[Nodes, Graph]:
    """Return the nodes of all texts in order, and their graph. Edges never cross text boundaries."""
    tokens = _Tokens(texts)
    shape = tokens.shape
    gap = tokens.gaps()
    word_class = tokens.word_classes()
    cue = prev_class = tokens.before(word_class)
    for _ in range(_MOST_FILLERS):
        cue = np.where(prev_class == _FILLER, tokens.before(cue), prev_class)
    follows_cue = np.where(
        shape >= _DIGITS, _ANNOUNCES_CODE[cue, gap], _ANNOUNCES_NAME[cue, gap]
    )
    is_speaker = np.roll((word_class == _SPEECH) & (gap == _SPACE), -1)

    is_node = (shape != _LOWER_CASE) | ((cue == _SECRET) & (gap == _ASSIGNMENT))
    is_node |= (gap == _GLUE) & tokens.before(shape >= _MIXED)
    # A cue applies to a whole phrase of similar nodes, such as a first name, an initial and a surname.
    is_joined = (
        (gap <= _SPACE)
        | (gap == _BRACKET)
        | ((gap == _FULL_STOP) & tokens.before(shape == _INITIAL))
    )
    is_similar = (gap == _GLUE) | (
        (shape >= _DIGITS) == tokens.before(shape >= _DIGITS)
    )
    phrase_ids = np.cumsum(~(is_joined & is_similar & is_node & tokens.before(is_node)))
    is_cued = (
        is_node
        & (word_class == _ORDINARY)
        & np.isin(phrase_ids, phrase_ids[is_node & (follows_cue | is_speaker)])
    )
    skip_tails, skip_heads = _build_skip_edges(tokens, is_cued)
    is_node[skip_heads] = True

    node_tokens = np.flatnonzero(is_node)
    follows_node = ((gap <= _BRACKET) & tokens.before(is_node))[node_tokens]
    chain_heads = node_tokens[follows_node]
    properties = (
        np.searchsorted(_LENGTH_BIN_EDGES, tokens.length[node_tokens], "right"),
        word_class[node_tokens],
        cue[node_tokens],
        cue[node_tokens] * _GAPS + gap[node_tokens],
        gap[node_tokens],
        is_speaker[node_tokens],
        np.bincount(phrase_ids)[phrase_ids[node_tokens]] >= _LONG_PHRASE,
    )
    graph = Graph(
        (
            np.column_stack(properties)
            + arrays.lengths_to_offsets(_PROPERTY_CARDINALITIES)[:-1]
        )
        * _SHAPES
        + shape[node_tokens, None],
        np.searchsorted(node_tokens, np.concatenate([chain_heads - 1, skip_tails])),
        np.searchsorted(node_tokens, np.concatenate([chain_heads, skip_heads])),
        np.concatenate(
            [
                gap[chain_heads],
                np.where(shape[skip_tails] == shape[skip_heads], _SAME, _SIMILAR),
            ]
        ),
    )
    row = tokens.row[node_tokens]
    text_start = tokens.offsets[row] + 1
    return (
        Nodes(
            row,
            tokens.start[node_tokens] - text_start,
            tokens.end[node_tokens] - text_start,
            follows_node & is_joined[node_tokens],
        ),
        graph,
    )
