"""Geohash decoding using integer arithmetic.

A geohash is a base-32 number with interleaved longitude and latitude bits. Parsing twelve
characters as one 60-bit word and deinterleaving its bits yields both coordinates.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    conv,
    greatest,
    lit,
    lower,
    rpad,
    sequence,
    shiftright,
    substring,
    translate,
    when,
)

from cellcast.functions.columns import ColumnLike

# The geohash alphabet and the corresponding standard base-32 digits.
ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"
_BASE32_DIGITS = "0123456789abcdefghijklmnopqrstuv"

BITS_PER_CHARACTER = 5

# Grid cells are the bounding boxes of six-character geohashes: 2^15 columns by 2^15 rows.
GRID_PRECISION = 6
GRID_BITS = GRID_PRECISION * BITS_PER_CHARACTER // 2
GRID_SIDE = 1 << GRID_BITS

_WORD_LENGTH = 12
_AXIS_BITS = _WORD_LENGTH * BITS_PER_CHARACTER // 2

# Offset of each axis's least significant bit within a word.
_LATITUDE_BIT = 0
_LONGITUDE_BIT = 1

# Deinterleaving (Morton decoding) masks: select the even bits, then compact them at each shift.
_EVEN_BITS = 0x5555555555555555
_MASK_BY_GAP = {
    1: 0x3333333333333333,
    2: 0x0F0F0F0F0F0F0F0F,
    4: 0x00FF00FF00FF00FF,
    8: 0x0000FFFF0000FFFF,
    16: 0x00000000FFFFFFFF,
}


def normalize_geohash(geohash: ColumnLike) -> Column:
    """Lowercase the geohash, returning null if it is empty or contains an invalid character."""
    lowered = lower(geohash)
    return when(lowered.rlike(rf"^[{ALPHABET}]++\z"), lowered)


def _extract_axis_bits(word_text: Column, axis_bit: int) -> Column:
    """Extract the 30 left-aligned bits of one axis from up to twelve geohash characters."""
    digits = rpad(translate(word_text, ALPHABET, _BASE32_DIGITS), _WORD_LENGTH, "0")
    bits = shiftright(conv(digits, 32, 10).cast("bigint"), axis_bit).bitwiseAND(
        _EVEN_BITS
    )
    for shift, mask in _MASK_BY_GAP.items():
        # Same as `bits | bits >> shift`, but references `bits` once so the expression grows linearly.
        bits = shiftright(bits * ((1 << shift) + 1), shift).bitwiseAND(mask)
    return bits


def _decode_axis(
    geohash: ColumnLike, axis_bit: int, extent: float
) -> tuple[Column, Column]:
    """Return the bounding box's centre and half-size along an axis spanning [-extent, extent]."""
    normalized = normalize_geohash(geohash)
    length = F.length(normalized)
    half_size = (
        F.pow(0.5, shiftright(length * BITS_PER_CHARACTER + axis_bit, 1)) * extent
    )

    def decode_word_offset(word_index: Column) -> Column:
        word_text = substring(normalized, word_index * _WORD_LENGTH + 1, _WORD_LENGTH)
        return _extract_axis_bits(word_text, axis_bit) * (
            F.pow(0.5**_AXIS_BITS, word_index + 1) * (2 * extent)
        )

    # Nearly all geohashes fit in one word, so only longer ones incur the cost of `aggregate`.
    extra_word_indices = sequence(lit(1), ((length - 1) / _WORD_LENGTH).cast("int"))
    multiword_offset = aggregate(
        extra_word_indices, half_size, lambda acc, i: acc + decode_word_offset(i)
    )
    centre_offset = when(length > _WORD_LENGTH, multiword_offset).otherwise(half_size)
    return decode_word_offset(lit(0)) - extent + centre_offset, half_size


def decode(geohash: ColumnLike) -> dict[str, Column]:
    """Decode a geohash to its centre (`latitude`, `longitude`) and half-sizes (`lat_err`, `lon_err`).

    All four are null for an invalid geohash. Decoding is case-insensitive; padded input is invalid.
    """
    latitude, lat_err = _decode_axis(geohash, _LATITUDE_BIT, 90.0)
    longitude, lon_err = _decode_axis(geohash, _LONGITUDE_BIT, 180.0)
    return {
        "latitude": latitude,
        "longitude": longitude,
        "lat_err": lat_err,
        "lon_err": lon_err,
    }


def truncate_to_grid(geohash: ColumnLike) -> Column:
    """Normalize a geohash and truncate it to grid precision. Shorter geohashes keep their length."""
    return substring(normalize_geohash(geohash), 1, GRID_PRECISION)


def grid_cell(geohash: ColumnLike) -> Column:
    """Return the grid cell containing the geohash, or null if the geohash is invalid or too short."""
    prefix = truncate_to_grid(geohash)
    return when(F.length(prefix) == GRID_PRECISION, prefix)


def geohash_prefixes(geohash: ColumnLike, shortest: int = 1) -> Column:
    """Return an array of the geohash's prefixes, from length `shortest` up to grid precision."""
    prefixes = [
        substring(geohash, 1, length) for length in range(shortest, GRID_PRECISION + 1)
    ]
    return F.slice(
        array(*prefixes), 1, greatest(F.length(geohash) - (shortest - 1), lit(0))
    )


def grid_position(cell: ColumnLike) -> dict[str, Column]:
    """Return a grid cell's column index `x` (west to east) and row index `y` (south to north)."""
    return {
        name: shiftright(
            _extract_axis_bits(cell, axis_bit), _AXIS_BITS - GRID_BITS
        ).cast("int")
        for name, axis_bit in (("x", _LONGITUDE_BIT), ("y", _LATITUDE_BIT))
    }
