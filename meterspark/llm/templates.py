"""Canonical text templates with typed placeholders for numbers, names and units."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from meterspark.llm.batches import (
    hash_strings,
    mix64,
    offsets,
    split_words,
    expand_run_lengths,
    rolling_hashes,
)

LITERAL, NUMBER, UNIT, NAME = range(4)
# Non-alphanumeric characters separate words, except a period or comma within a word, as in 3.5.
SEPARATOR_PATTERN = r"[^\pL\pN\pM\s.,]+|[.,]\B"

# English number words.
ONES = "zero one two three four five six seven eight nine".split()
TEENS = "ten eleven twelve thirteen fourteen fifteen sixteen seventeen eighteen nineteen".split()
TENS = "twenty thirty forty fifty sixty seventy eighty ninety".split()
SCALES = "dozen hundred thousand million billion".split()
NUMBER_WORDS = ["half", *ONES, *TEENS, *TENS, *SCALES]
# Units of length, mass, volume, time, currency, etc.; each also matches with a plural "s".
UNITS = """
mm cm m km millimeter centimeter meter kilometer millimetre centimetre metre kilometre
inch inches foot feet ft yard mile mph mg g kg gram kilogram ton tonne ounce oz pound lb
ml l liter litre milliliter millilitre gallon pint cup second minute hour day week month year
cent dollar euro yen rupee usd eur percent degree celsius fahrenheit watt kw kwh volt joule
""".split()
# Regex replacements that split the unit into its own word, as in 5km and 20%.
UNIT_REWRITES = {
    rf"(?i)([0-9])((?:{'|'.join(UNITS)})s?)\b": r"\1 \2",
    "([0-9]) ?%": r"\1 percent ",
}
# Words that are capitalised only because they start a sentence; never treated as names.
SENTENCE_STARTERS = """
a an the this that these those each every all some i he she it we you they his her its their there
and but or if then so as at by for from in of on to with after before
how what when where which who why is are was were do does did can find compute suppose
""".split()


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, as flat arrays of lowercase word hashes and slot kinds.

    A number such as "two hundred forty-one" is merged into one word, so it fills the same slot
    as 241.
    """

    values: np.ndarray
    kinds: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts into words, classifying each distinct word only once."""
        for pattern, replacement in (*UNIT_REWRITES.items(), (SEPARATOR_PATTERN, " ")):
            texts = pc.replace_substring_regex(texts, pattern, replacement)
        words, bounds = split_words(texts)
        encoded = pc.dictionary_encode(words)
        lowercase = pc.utf8_lower(encoded.dictionary)
        codes = encoded.indices.to_numpy()
        is_numeric = _to_numpy_mask(
            pc.utf8_is_numeric(pc.utf8_slice_codeunits(lowercase, 0, 1))
        )
        is_capitalised = _to_numpy_mask(
            pc.utf8_is_title(pc.utf8_slice_codeunits(encoded.dictionary, 0, 2))
        )
        kind_masks = {
            NUMBER: is_numeric | _is_in(lowercase, NUMBER_WORDS),
            UNIT: _is_in(lowercase, UNITS + [f"{unit}s" for unit in UNITS]),
            NAME: is_capitalised & ~_is_in(lowercase, SENTENCE_STARTERS),
        }
        kinds = np.select(list(kind_masks.values()), list(kind_masks), LITERAL).astype(
            np.int8
        )[codes]

        after_number = (
            np.flatnonzero((kinds[:-1] == NUMBER) & (kinds[1:] == NUMBER)) + 1
        )
        previous, current = (
            lowercase.take(codes[idx]) for idx in (after_number - 1, after_number)
        )
        is_continuation = (
            (_is_in(previous, TENS) & _is_in(current, ONES))
            | (_is_in(previous, SCALES) & _is_in(current, NUMBER_WORDS))
            | _is_in(current, SCALES)
        )
        unmerged = cls(hash_strings(lowercase)[codes], kinds, bounds)
        return unmerged._joined(np.setdiff1d(after_number[is_continuation], bounds))

    def templates(self, width: int) -> list[np.ndarray]:
        """Return two template hashes per sliding window: with names masked and with names kept.

        Names are detected by capitalisation, so the second variant matches copies whose case was
        changed. A template that is more than half placeholders would match any list or table, so
        such a window falls back to keeping its names and, if that is not enough, all its values.
        """
        placeholders = mix64(np.arange(NAME + 1, dtype=np.uint64))[self.kinds]
        is_literal = self.kinds == LITERAL
        variants = [rolling_hashes(self.values, width)]
        for keep_mask in (is_literal | (self.kinds == NAME), is_literal):
            masked = np.where(keep_mask, self.values, placeholders)
            prefix_sums = offsets(keep_mask)
            is_distinctive = 2 * (prefix_sums[width:] - prefix_sums[:-width]) >= width
            variants.insert(
                0, np.where(is_distinctive, rolling_hashes(masked, width), variants[0])
            )
        return variants[:2]

    def slot_patterns(self, width: int) -> np.ndarray:
        """Hash each window's slot kinds and each slot value's distance to its first occurrence."""
        slots = np.flatnonzero(self.kinds != LITERAL)
        values_by_text = self.values[slots] ^ mix64(
            self.locate(slots)[0].astype(np.uint64)
        )
        _, first_idx, inverse = np.unique(
            values_by_text, return_index=True, return_inverse=True
        )
        slot_codes = self.kinds.astype(np.int64)
        slot_codes[slots] += (NAME + 1) * (slots - slots[first_idx][inverse])
        return rolling_hashes(mix64(slot_codes.view(np.uint64)), width)

    def locate(self, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Map flat word indices to (text index, position in the text, word count of the text)."""
        text_idx = self.bounds.searchsorted(starts, "right") - 1
        return text_idx, starts - self.bounds[text_idx], np.diff(self.bounds)[text_idx]

    def _joined(self, positions: np.ndarray) -> "Words":
        """Merge the word at each of ``positions`` into the preceding word."""
        if not len(positions):
            return self
        run_starts = np.delete(np.arange(len(self.values)), positions)
        _, index_in_run = expand_run_lengths(
            np.diff(run_starts, append=len(self.values))
        )
        values = np.add.reduceat(
            self.values * (2 * index_in_run + 1).view(np.uint64), run_starts
        )
        return Words(
            values, self.kinds[run_starts], run_starts.searchsorted(self.bounds)
        )


def _is_in(words: pa.Array, vocabulary: list[str]) -> np.ndarray:
    return _to_numpy_mask(pc.is_in(words, pa.array(vocabulary, words.type)))


def _to_numpy_mask(flags: pa.Array) -> np.ndarray:
    return flags.to_numpy(zero_copy_only=False)
