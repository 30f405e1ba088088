"""Load byte-level BPE vocabularies from common tokenizer file formats."""

import base64
import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from pathlib import Path

# Pre-tokenizer regex that splits text into words before BPE merges are applied.
BYTE_LEVEL_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Code points of letters and digits added after Unicode 16. The ``regex`` package recognises them, but the public
# tokenizer libraries do not, and treat them as symbols when splitting words.
RECENT_CODE_POINTS = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
    10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3
    16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6
    1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4
    1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
""".split()


@dataclass(frozen=True)
class Vocabulary:
    """Token ids, BPE merge ranks, and special tokens that are never split."""

    ids: Mapping[bytes, int]
    ranks: Mapping[tuple[bytes, bytes], int]
    special: Mapping[str, int] = field(default_factory=dict)
    pattern: str = BYTE_LEVEL_PATTERN

    def __post_init__(self) -> None:
        if any(bytes([byte]) not in self.ids for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")

    def tokens(self) -> Sequence[bytes]:
        """Return the token bytes indexed by id, with empty bytes for unused ids."""
        token_by_id = {token_id: token for token, token_id in self.ids.items()}
        token_by_id |= {
            token_id: token.encode() for token, token_id in self.special.items()
        }
        return [
            token_by_id.get(token_id, b"") for token_id in range(max(token_by_id) + 1)
        ]


def read_tokenizer_json(path: str) -> Vocabulary:
    """Read a ``tokenizers`` JSON file. Raise ``ValueError`` if it is not plain byte-level BPE."""
    spec = json.loads(Path(path).read_text(encoding="utf-8"))
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    added_tokens = spec.get("added_tokens", [])
    unsupported_options = [
        spec.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        pre_tokenizer.get("use_regex") is False,
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token.get(option)
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")

    byte_decoder = _bytes_by_character()

    def to_bytes(token: str) -> bytes:
        return bytes(map(byte_decoder.__getitem__, token))

    special_tokens = {token["content"]: token["id"] for token in added_tokens}
    merges = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    return Vocabulary(
        ids={
            to_bytes(token): token_id
            for token, token_id in model["vocab"].items()
            if token not in special_tokens
        },
        ranks={
            (to_bytes(left), to_bytes(right)): rank
            for rank, (left, right) in enumerate(merges)
        },
        special=special_tokens,
    )


def read_rank_file(path: str, pattern: str = BYTE_LEVEL_PATTERN) -> Vocabulary:
    """Read one base64 token and id per line. Two tokens that concatenate to a third form a merge, ranked by its id."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    ids = {base64.b64decode(token): int(token_id) for token, token_id in lines}
    splits = ((token[:i], token[i:]) for token in ids for i in range(1, len(token)))
    ranks = {
        (left, right): ids[left + right]
        for left, right in splits
        if left in ids and right in ids
    }
    return Vocabulary(ids, ranks, pattern=pattern)


def character_class(code_points: Sequence[str]) -> str:
    """Build a regex character class from hexadecimal code points and code point ranges."""
    ranges = (
        "-".join(chr(int(bound, 16)) for bound in span.split("-"))
        for span in code_points
    )
    return f"[{''.join(ranges)}]"


def _bytes_by_character() -> dict[str, int]:
    """Map tokenizer JSON characters to bytes. Visible Latin-1 bytes keep their code point; the rest start at 256."""
    visible = [
        byte for byte in range(256) if chr(byte).isprintable() and chr(byte) != " "
    ]
    remapped = [byte for byte in range(256) if byte not in visible]
    return {chr(byte): byte for byte in visible} | {
        chr(256 + n): byte for n, byte in enumerate(remapped)
    }
