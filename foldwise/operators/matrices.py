"""Feature matrix operations on a block of rows within a task: NumPy arrays, or `SparseRows` for term counts."""

import zlib
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

# Use dense multiplication for columns shared by more than this fraction of all row pairs.
_DENSE_PAIR_SHARE = 1 / 2000
_NARROW = 8
# Maximum lookup table size for integer count products, and a tile size that fits in the CPU cache.
_TABLE_CELLS, _TILE_CELLS = 2**24, 2**18
_TILE_LOOKUPS = 2**14
# Maximum squared norm of a "short" count row. The squared distance between two short rows fits in a uint8.
_SHORT_NORM = 127
# The uint8 fast path only pays off when the fraction of long rows is below this threshold.
_LONG_SHARE = 1 / 32
# Column type for dense vectors that are losslessly compressed because they will be shuffled many times.
COMPRESSED = "array<binary>"
_WINDOW_BITS = -12
_FEW_GROUPS = 12


@dataclass(frozen=True)
class SparseRows:
    """Compressed sparse row (CSR) matrix that supports multiplication by a dense matrix with `@`."""

    offsets: np.ndarray
    indices: np.ndarray
    values: np.ndarray
    width: int

    @classmethod
    def of_columns(
        cls,
        offsets: np.ndarray,
        unique_columns: np.ndarray,
        inverse: np.ndarray,
        values: np.ndarray,
        width: int,
    ) -> "SparseRows":
        """Build a matrix from precomputed unique columns and inverse indices, populating the `columns` cache."""
        matrix = cls(offsets, unique_columns[inverse], values, width)
        vars(matrix)["columns"] = unique_columns, inverse
        return matrix

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __reduce__(self) -> tuple:
        """Exclude cached properties when pickling."""
        return SparseRows, (self.offsets, self.indices, self.values, self.width)

    @property
    def shape(self) -> tuple[int, int]:
        return len(self), self.width

    @cached_property
    def rows(self) -> np.ndarray:
        """The row index of each stored value."""
        return np.repeat(np.arange(len(self)), np.diff(self.offsets))

    @cached_property
    def columns(self) -> tuple[np.ndarray, np.ndarray]:
        """The sorted unique column indices, and the inverse indices mapping each stored value to them."""
        return np.unique(self.indices, return_inverse=True)

    @cached_property
    def holds_counts(self) -> bool:
        return bool(
            (self.values == np.floor(self.values)).all() and (self.values >= 0).all()
        )

    @cached_property
    def distance_table(self) -> "_DistanceTable":
        return _DistanceTable(self)

    def __getitem__(self, key: slice | np.ndarray) -> "SparseRows":
        starts = self.offsets[:-1][key]
        ends = self.offsets[1:][key]
        idx = concat_ranges(starts, ends - starts)
        return SparseRows(
            np.append(0, np.cumsum(ends - starts)),
            self.indices[idx],
            self.values[idx],
            self.width,
        )

    def __matmul__(self, dense: np.ndarray) -> np.ndarray:
        return _sums(self.rows, self.values * dense[self.indices].T, len(self)).T

    def dense(self, columns: np.ndarray) -> np.ndarray:
        """Return the given columns as a dense float32 matrix. `columns` must be sorted."""
        matrix = np.zeros((len(self), len(columns)), np.float32)
        positions = np.searchsorted(columns, self.indices)
        mask = np.append(columns, -1)[positions] == self.indices
        matrix[self.rows[mask], positions[mask]] = self.values[mask]
        return matrix


Matrix = np.ndarray | SparseRows


@dataclass
class ColumnSums:
    """Sums for the sorted, non-empty `columns` of a wide matrix, stored sparsely until converted to an array."""

    columns: np.ndarray
    amounts: np.ndarray
    width: int

    def __array__(self, dtype=None, copy=None) -> np.ndarray:
        dense = np.zeros((self.width, self.amounts.shape[1]), self.amounts.dtype)
        dense[self.columns] = self.amounts
        return dense

    def __add__(self, other: "ColumnSums") -> "ColumnSums":
        """Add `other` in place. The left operand is mutated, so it must be an accumulator that is not shared."""
        positions = np.searchsorted(self.columns, other.columns)
        is_new = np.searchsorted(self.columns, other.columns, "right") == positions
        self.amounts[positions[~is_new]] += other.amounts[~is_new]
        if is_new.any():
            self.columns = np.insert(
                self.columns, positions[is_new], other.columns[is_new]
            )
            self.amounts = np.insert(
                self.amounts, positions[is_new], other.amounts[is_new], axis=0
            )
        return self


class WeightSums(ColumnSums):
    """Column sums sized to a model's weights. The accumulator is dense, so adding a block is O(block size)."""

    def __add__(self, other: ColumnSums) -> "WeightSums":
        if not isinstance(self.columns, slice):
            self.columns, self.amounts = slice(None), np.asarray(self)
        self.amounts[other.columns] += other.amounts
        return self

    def __reduce__(self) -> tuple:
        nonzero_idx = np.flatnonzero(self.amounts.any(axis=1))
        columns = (
            nonzero_idx.astype(np.int32)
            if isinstance(self.columns, slice)
            else self.columns[nonzero_idx]
        )
        return WeightSums, (columns, self.amounts[nonzero_idx], self.width)


class PairwiseDistances:
    """Pairwise squared distances between the rows of `a` and `b`, cached so several functions can be applied.

    Distances between count vectors take few distinct integer values, so each function is evaluated once per value
    and then looked up. Distances between short rows are stored as uint8; the few long rows are computed separately.
    """

    def __init__(self, a: Matrix, b: Matrix):
        self._width = len(b)
        self._levels = None
        self._apart = []
        are_counts = isinstance(a, SparseRows) and a.holds_counts and b.holds_counts
        if (
            are_counts
            and 0 < len(b.columns[0]) * len(b) <= _TABLE_CELLS
            and _has_mostly_small_norms(a)
            and _has_mostly_small_norms(b)
        ):
            self._squared, self._apart = b.distance_table.compare(a)
            self._levels = np.arange(int(self._squared.max()) + 1, dtype=np.float32)
            return
        self._squared = squared_distances(a, b)
        if (
            are_counts
            and (max_sq_dist := self._squared.max(initial=0)) < self._squared.size / 4
        ):
            self._levels = np.arange(int(max_sq_dist) + 1, dtype=np.float32)
            self._squared = self._squared.astype(np.min_scalar_type(int(max_sq_dist)))

    def map(self, func: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Apply an elementwise function to the squared distance matrix."""
        if self._levels is None:
            return func(self._squared)
        values = _tiled_lookup(func(self._levels), self._squared)[:, : self._width]
        for index, sq_dists in self._apart:
            values[index] = func(sq_dists)
        return values


class _DistanceTable:
    """Lookup table of count rows indexed by column, built once and reused for every block compared against it."""

    def __init__(self, matrix: SparseRows):
        self.columns, inverse = matrix.columns
        self.rows = SparseRows(
            matrix.offsets, inverse, matrix.values, len(self.columns)
        )
        self.norms = squared_norms(matrix)
        self.long = np.flatnonzero(self.norms > _SHORT_NORM)
        self.long_counts = self.rows[self.long].dense(np.arange(len(self.columns))).T
        # Pad to avoid a power-of-two row stride in the result, which slows down matrix multiplication.
        is_short = self.norms <= _SHORT_NORM
        padded_width = 16 * (len(matrix) // 16 + 1)
        self.short_norms = np.pad(
            self.norms * is_short, (0, padded_width - len(matrix))
        ).astype(np.uint8)
        self.doubled = np.zeros((len(self.columns), padded_width), np.uint8)
        self.doubled[inverse, matrix.rows] = 2 * matrix.values * is_short[matrix.rows]

    def compare(self, a: SparseRows) -> tuple[np.ndarray, list[tuple]]:
        """Return the squared distances from `a` as uint8, plus `(index, squared distances)` overrides for long rows."""
        (columns, inverse), norms = a.columns, squared_norms(a)
        positions = np.searchsorted(self.columns[:-1], columns)
        is_shared = self.columns[positions] == columns
        is_short = norms <= _SHORT_NORM
        aligned = SparseRows(
            a.offsets,
            positions[inverse],
            a.values * is_shared[inverse],
            len(self.columns),
        )
        sq_dists = _table_sums(
            self.doubled, aligned.indices, aligned.values * is_short[a.rows], a.offsets
        )
        # The uint8 subtraction may wrap around; adding the other norm restores the correct value.
        np.subtract(self.short_norms, sq_dists, out=sq_dists)
        sq_dists += (norms * is_short).astype(np.uint8)[:, None]
        overrides = []
        if len(self.long):
            products = aligned @ self.long_counts
            overrides.append(
                (
                    np.s_[:, self.long],
                    norms[:, None] + self.norms[self.long] - 2 * products,
                )
            )
        if not is_short.all():
            products = (
                self.rows @ aligned[~is_short].dense(np.arange(len(self.columns))).T
            )
            overrides.append(
                (~is_short, norms[~is_short, None] + self.norms - 2 * products.T)
            )
        return sq_dists, overrides


def column_sums(
    x: Matrix, weights: np.ndarray, squared: bool = False
) -> np.ndarray | ColumnSums:
    """Compute `x.T @ weights`, optionally squaring `x` elementwise first. Sparse sums use the dtype of `weights`."""
    if isinstance(x, np.ndarray):
        return (x * x if squared else x).T @ weights
    (unique_columns, inverse), values = x.columns, x.values**2 if squared else x.values
    sums = _sums(inverse, values * weights.take(x.rows, axis=0).T, len(unique_columns))
    return WeightSums(unique_columns, sums.T.astype(weights.dtype), x.width)


def from_arrow(column: pa.Array) -> Matrix:
    """Convert Arrow lists to a float64 matrix, `(size, indices, values)` structs to CSR, other types to a vector."""
    if pa.types.is_struct(column.type):
        indices = column.field("indices")
        values = column.field("values")
        offsets = indices.offsets.to_numpy()
        width = column.field("size")[0].as_py()
        return SparseRows(
            offsets - offsets[0],
            indices.flatten().to_numpy(),
            values.flatten().to_numpy(),
            width,
        )
    if pa.types.is_list(column.type) and _is_binary_list(column.type):
        buffers = (
            zlib.decompress(blob, _WINDOW_BITS) for blob in column.flatten().to_pylist()
        )
        vectors = [np.frombuffer(buffer[1:], chr(buffer[0])) for buffer in buffers]
        return np.concatenate(vectors, dtype=float).reshape(len(column), -1)
    if pa.types.is_list(column.type):
        return (
            column.flatten()
            .to_numpy()
            .astype(float, copy=False)
            .reshape(len(column), -1)
        )
    return column.to_numpy(zero_copy_only=False)


def to_arrow(values: np.ndarray, arrow_type: pa.DataType) -> pa.Array:
    """Convert a vector to an Arrow array, or a matrix to an Arrow list array."""
    if not pa.types.is_list(arrow_type):
        return pa.array(values).cast(arrow_type, safe=False)
    if _is_binary_list(arrow_type):
        values_u8 = values.clip(0, 255).astype(np.uint8)
        # Adding zero normalizes -0.0 to 0.0, so equal vectors serialize to identical bytes.
        vectors = (
            row_u8 if fits else row + 0.0
            for row, row_u8, fits in zip(
                values, values_u8, (values_u8 == values).all(axis=1)
            )
        )
        return pa.array(
            [
                [zlib.compress(x.dtype.char.encode() + x.tobytes(), 1, _WINDOW_BITS)]
                for x in vectors
            ],
            arrow_type,
        )
    offsets = pa.array(np.arange(len(values) + 1) * values.shape[1], pa.int32())
    return pa.ListArray.from_arrays(
        offsets, to_arrow(values.ravel(), arrow_type.value_type), arrow_type
    )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)`."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )


def squared_norms(x: Matrix) -> np.ndarray:
    if isinstance(x, SparseRows):
        return np.bincount(x.rows, x.values**2, len(x)).astype(float)
    return np.einsum("ij,ij->i", x, x)


def inner_products(a: Matrix, b: Matrix) -> np.ndarray:
    """Compute pairwise dot products between the rows of `a` and `b`.

    For sparse inputs, the few frequent columns use dense multiplication and the many rare ones are matched
    entry by entry. Short rows of integer counts use a lookup table and need no multiplication.
    """
    if not isinstance(a, SparseRows):
        return a @ b.T
    column_order = np.argsort(b.indices, kind="stable")
    columns, inverse = a.columns
    starts, ends = np.searchsorted(b.indices[column_order], [columns, columns + 1])
    is_frequent = np.bincount(inverse) * (ends - starts) > _DENSE_PAIR_SHARE * len(
        a
    ) * len(b)
    is_shared = ends > starts
    if (
        len(a) * len(b) >= _TILE_CELLS
        and is_shared.sum() * len(b) <= _TABLE_CELLS
        and a.holds_counts
        and b.holds_counts
    ):
        upper_bound = np.sqrt(squared_norms(a).max() * squared_norms(b).max())
        if upper_bound < 2**16 and a.values @ is_shared[
            inverse
        ] < is_frequent.sum() * len(a):
            return _count_products(
                a, b, is_shared, np.min_scalar_type(int(upper_bound))
            )
    products = a.dense(columns[is_frequent]) @ b.dense(columns[is_frequent]).T
    n_matches = np.where(is_frequent, 0, ends - starts)[inverse]
    if n_matches.any():
        a_idx = np.repeat(np.arange(len(n_matches)), n_matches)
        b_idx = column_order[concat_ranges(starts[inverse], n_matches)]
        partial_products = (a.values[a_idx] * b.values[b_idx]).astype(np.float32)
        np.add.at(
            products.reshape(-1),
            a.rows[a_idx] * len(b) + b.rows[b_idx],
            partial_products,
        )
    return products


def squared_distances(a: Matrix, b: Matrix) -> np.ndarray:
    """Compute pairwise squared Euclidean distances between the rows of `a` and `b`."""
    if isinstance(a, np.ndarray) and a.shape[1] <= _NARROW:
        # Subtract low-dimensional vectors directly, which keeps zeros and ties exact.
        return sum(
            np.square(a[:, None, axis] - b[None, :, axis]) for axis in range(a.shape[1])
        )
    sq_dists = inner_products(a, b)
    sq_dists *= -2
    sq_dists += squared_norms(a).astype(sq_dists.dtype)[:, None]
    sq_dists += squared_norms(b).astype(sq_dists.dtype)
    return np.maximum(sq_dists, 0, out=sq_dists)


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Compute pairwise Euclidean distances between the rows of `a` and `b`. Identical rows give exactly 0."""
    sq_dists = squared_distances(a, b)
    a_idx, b_idx = np.nonzero(sq_dists < 1e-9 * squared_norms(a)[:, None])
    sq_dists[a_idx, b_idx] = squared_norms(a[a_idx] - b[b_idx])
    return np.sqrt(sq_dists)


def group_sums(x: np.ndarray, groups: np.ndarray, n_groups: int) -> np.ndarray:
    """Sum rows by group. Matrix multiplication is O(rows * groups), so it is only used for small cases."""
    unique_groups, inverse = np.unique(groups, return_inverse=True)
    sums = np.zeros((n_groups, x.shape[1]), x.dtype)
    if len(unique_groups) > _FEW_GROUPS and x.size >= _TILE_CELLS // 2:
        for group, row_idx in zip(
            unique_groups,
            np.split(inverse.argsort(kind="stable"), np.bincount(inverse).cumsum()),
        ):
            sums[group] = x.take(row_idx, axis=0).sum(axis=0)
    else:
        sums[unique_groups] = (
            np.arange(len(unique_groups))[:, None] == inverse
        ).astype(x.dtype) @ x
    return sums


def smallest(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the column indices and values of the k smallest entries in each row, in ascending order of value."""
    columns = np.argpartition(matrix, min(k, matrix.shape[1]) - 1, axis=1)[:, :k]
    values = np.take_along_axis(matrix, columns, axis=1)
    order = values.argsort(axis=1, kind="stable")
    return np.take_along_axis(columns, order, axis=1), np.take_along_axis(
        values, order, axis=1
    )


def _count_products(
    a: SparseRows, b: SparseRows, is_shared: np.ndarray, dtype: np.dtype
) -> np.ndarray:
    """Compute `a @ b.T` by adding a column of `b` per term occurrence in `a`. `is_shared` masks columns in both."""
    columns, inverse = a.columns
    table = np.zeros((is_shared.sum(), len(b)), dtype)
    mask = np.isin(b.indices, columns)
    table[np.searchsorted(columns[is_shared], b.indices[mask]), b.rows[mask]] = (
        b.values[mask]
    )
    return _table_sums(
        table,
        (is_shared.cumsum() - 1)[inverse],
        a.values * is_shared[inverse],
        a.offsets,
    ).astype(np.float32)


def _table_sums(
    table: np.ndarray, terms: np.ndarray, counts: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Sum the table rows indexed by `terms`, weighted by `counts`, within each segment delimited by `offsets`."""
    repeats, dtype = counts.astype(int), table.dtype
    terms = np.repeat(terms, repeats)
    offsets = np.append(0, repeats.cumsum())[offsets]
    lengths = np.diff(offsets)
    products = np.empty((len(offsets) - 1, table.shape[1]), dtype)
    for tile in np.array_split(
        np.argsort(-lengths), min(len(lengths), products.size // _TILE_CELLS or 1)
    ):
        acc = np.zeros((len(tile), table.shape[1]), dtype)
        starts = offsets[tile]
        sizes = lengths[tile]
        n_steps = sizes[0] if sizes[0] <= _SHORT_NORM else sizes[len(tile) // 16]
        for step, n_active in enumerate(np.searchsorted(-sizes, -np.arange(n_steps))):
            acc[:n_active] += table.take(terms[starts[:n_active] + step], axis=0)
        # Finish the few longest rows individually so they do not add iterations to the vectorized loop.
        for row in np.flatnonzero(sizes > n_steps):
            tail_terms, tail_counts = np.unique(
                terms[starts[row] + n_steps : starts[row] + sizes[row]],
                return_counts=True,
            )
            acc[row] += (table[tail_terms] * tail_counts.astype(dtype)[:, None]).sum(
                axis=0, dtype=dtype
            )
        products[tile] = acc
    return products


def _has_mostly_small_norms(x: SparseRows) -> bool:
    return (squared_norms(x) > _SHORT_NORM).sum() < _LONG_SHARE * len(x)


def _tiled_lookup(table: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return `table[indices]`, working in tiles that fit the CPU cache because NumPy first upcasts indices to int64."""
    values = np.empty(indices.shape, table.dtype)
    indices, out = indices.ravel(), values.ravel()
    if indices.dtype == np.uint8 and indices.size % 2 == 0:
        # Treat two adjacent bytes as one uint16 index into a table of all pairs, which halves the lookups.
        pairs = (
            np.arange(256 * len(table), dtype=np.uint16).view(np.uint8).reshape(-1, 2)
        )
        table = table.take(pairs, mode="clip")
        indices = indices.view(np.uint16)
        out = out.reshape(-1, 2)
    for start in range(0, len(indices), _TILE_LOOKUPS):
        tile = slice(start, start + _TILE_LOOKUPS)
        table.take(indices[tile], axis=0, out=out[tile], mode="wrap")
    return values


def _is_binary_list(arrow_type: pa.ListType) -> bool:
    return arrow_type.value_type in (pa.binary(), pa.large_binary())


def _sums(groups: np.ndarray, weights: np.ndarray, n_groups: int) -> np.ndarray:
    return np.array([np.bincount(groups, row, n_groups) for row in weights], float)
