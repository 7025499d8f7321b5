"""NumPy helpers for flat arrays that are partitioned into contiguous groups by *offsets*."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quadrille.kernels.ragged import counts_to_offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = counts_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_group_indices(positions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the index of the group that contains each position."""
    return np.searchsorted(offsets, positions, side="right") - 1


def sum_by_group(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the rows of each group. Empty groups sum to zero."""
    non_empty = offsets[1:] > offsets[:-1]
    sums = np.add.reduceat(values, offsets[:-1][non_empty])
    totals = np.zeros((len(non_empty), *values.shape[1:]), sums.dtype)
    totals[non_empty] = sums
    return totals


def changes(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the rows that differ from the previous row. The first is always True."""
    differs = np.ones(len(columns[0]), bool)
    differs[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return differs


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable ``argsort`` of non-negative integers.

    When key and index fit in one int64, they are packed and sorted by value, which is much faster.
    """
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        return np.argsort(keys, kind="stable")
    packed = keys.astype(np.int64) << index_bits
    packed |= np.arange(len(keys))
    packed.sort()
    return packed & ((1 << index_bits) - 1)


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and the index of each input value among them."""
    encoded = pa.array(values).dictionary_encode()
    unique_values = encoded.dictionary.to_numpy()
    order = np.argsort(unique_values)
    ranks = np.empty_like(order)
    ranks[order] = np.arange(len(order))
    return unique_values[order], ranks[encoded.indices.to_numpy()]


def lookup_indices(
    value_set: np.ndarray | pa.Array, values: np.ndarray | pa.Array
) -> np.ndarray:
    """Return the index of each value in ``value_set``, or -1 if it is not found."""
    return (
        pc.index_in(pa.array(values), pa.array(value_set))
        .fill_null(-1)
        .to_numpy()
        .astype(np.int64)
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with SplitMix64, a bijective mixer with full avalanche."""
    mixed = values + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> 31)


def merge_spans(
    groups: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans in each group, sorting the result by group and start."""
    shift = groups.astype(np.int64) * (int(ends.max(initial=0)) + 1)
    order = stable_argsort(shift + starts)
    groups = groups[order]
    starts = starts[order]
    shift = shift[order]
    max_end = np.maximum.accumulate(shift + ends[order])
    is_new_span = np.ones(len(order), bool)
    is_new_span[1:] = (shift + starts)[1:] > max_end[:-1]
    return (
        groups[is_new_span],
        starts[is_new_span],
        (max_end - shift)[np.roll(is_new_span, -1)],
    )


def to_list_array(
    groups: np.ndarray, num_groups: int, values: pa.Array
) -> pa.ListArray:
    """Collect values into one list per group. ``groups`` must be sorted in ascending order."""
    return pa.ListArray.from_arrays(
        np.searchsorted(groups, np.arange(num_groups + 1)), values
    )


def flatten_struct_lists(lists: pa.ListArray) -> list[np.ndarray]:
    """Flatten lists of structs into an array of group indices followed by one array per field."""
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    fields = [
        field.to_numpy(zero_copy_only=False) for field in lists.flatten().flatten()
    ]
    return [np.repeat(np.arange(len(lists)), lengths), *fields]


def records(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build a struct array from the given fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
