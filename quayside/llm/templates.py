"""Normalize texts into templates: lowercased words with typed placeholders for slots.

A *slot* is a number (in digits, with any currency sign or attached unit, or spelled out), a unit,
or a name, which is any capitalized word that is not a common sentence opener. Punctuation is
dropped, and pronouns share a gender-neutral placeholder because they vary with names. The word
lists are English-only; digit and capitalization checks work in any language that uses them.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quayside.llm.arrays import lengths_to_offsets
from quayside.llm.words import Words, byte_membership_mask, hash_strings

NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""".split()
# Units of length, area, volume, mass, time, speed, temperature and money. Plurals are added below.
UNIT_NAMES = """
    millimeter millimetre centimeter centimetre meter metre kilometer kilometre yard mile acre
    hectare milliliter millilitre liter litre gallon quart pint cup milligram gram kilogram ton
    tonne ounce pound second minute hour day week month year degree dollar cent euro
""".split()
# Abbreviations, and units whose plural is not formed with an "s".
OTHER_UNITS = """
    mm cm m km ft yd mi inch inches foot feet ml l mg g kg oz lb lbs sec min hr hrs mph kph
    celsius fahrenheit usd eur gbp yen percent %
""".split()
SENTENCE_OPENERS = """
    a an the this that these those there it its we you i if when while after before then and but or
    so in on at for from to of with by as each every all some how what which who why where is are
    was were do does did can will find solve calculate compute suppose let given
""".split()
PRONOUNS = (
    "he she they him her them his hers their theirs himself herself themselves".split()
)

_WORD_BYTES = (string.ascii_letters + string.digits + "%").encode() + bytes(
    range(0x80, 0x100)
)


class TemplatedWords:
    """Templated texts as arrays of 64-bit hashes, with one entry per word.

    ``plain`` hashes the lowercased words, and ``tokens`` does so after placeholder substitution.
    ``slots`` holds the word's hash at slot positions and 0 elsewhere.
    """

    def __init__(self, texts: list[bytes]):
        self.words = Words(
            [text.decode(errors="replace").encode() for text in texts], _word_byte_mask
        )
        vocabulary, codes = self.words.vocabulary()
        original = vocabulary.view(pa.large_string())
        lowercased = pc.utf8_lower(original)

        def is_in(word_list: list[str]) -> np.ndarray:
            return _to_numpy_mask(
                pc.is_in(lowercased, pa.array(word_list, lowercased.type))
            )

        is_pronoun = is_in(PRONOUNS)
        placeholder_masks = {
            "<pronoun>": is_pronoun,
            "<number>": _to_numpy_mask(pc.match_substring_regex(lowercased, r"^\d"))
            | is_in(NUMBER_WORDS),
            "<unit>": is_in(
                [*UNIT_NAMES, *(f"{name}s" for name in UNIT_NAMES), *OTHER_UNITS]
            ),
            "<name>": _to_numpy_mask(pc.utf8_is_title(original))
            & ~is_in(SENTENCE_OPENERS),
        }
        word_hashes = hash_strings(lowercased)
        tokens = np.select(
            list(placeholder_masks.values()),
            hash_strings(pa.array(list(placeholder_masks))),
            word_hashes,
        )
        slots = word_hashes * ((tokens != word_hashes) & ~is_pronoun)
        self.plain = word_hashes[codes]
        self.tokens = tokens[codes]
        self.slots = slots[codes]

    def slots_in_windows(self, width: int) -> np.ndarray:
        """Count the slots in the window of ``width`` words starting at each position."""
        prefix_sums = lengths_to_offsets(
            np.append(self.slots != 0, np.zeros(width - 1, bool))
        )
        return prefix_sums[width:] - prefix_sums[:-width]

    def slot_recurrences(self) -> np.ndarray:
        """Return each slot's distance in words to the previous equal slot in its text, or 0."""
        positions = np.flatnonzero(self.slots)
        positions = positions[np.argsort(self.slots[positions], kind="stable")]
        previous, current = positions[:-1], positions[1:]
        text_indices = self.words.text_index
        is_repeat = (self.slots[previous] == self.slots[current]) & (
            text_indices[previous] == text_indices[current]
        )
        distances = np.zeros(len(self.slots), np.uint64)
        distances[current[is_repeat]] = (current - previous)[is_repeat]
        return distances


def _to_numpy_mask(values: pa.Array) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False)


def _word_byte_mask(data: bytes) -> np.ndarray:
    """Return a mask of word bytes: letters, digits, ``%``, and periods or commas between digits."""
    is_word_byte = byte_membership_mask(data, _WORD_BYTES).copy()
    is_digit = byte_membership_mask(data, string.digits.encode())
    is_word_byte[1:-1] |= (
        is_digit[:-2] & byte_membership_mask(data, b".,")[1:-1] & is_digit[2:]
    )
    # Exclude non-ASCII symbols and punctuation: U+0080 to U+00BF, and U+2000 to U+20BF.
    values = np.frombuffer(data, np.uint8)
    two_byte_starts = np.flatnonzero(values == 0xC2)
    three_byte_starts = np.flatnonzero(values == 0xE2)
    is_word_byte[two_byte_starts[:, None] + np.arange(2)] = False
    is_word_byte[
        three_byte_starts[values[three_byte_starts + 1] <= 0x82, None] + np.arange(3)
    ] = False
    return is_word_byte
