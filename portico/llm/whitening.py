"""Whitening of embeddings with components found in exact arithmetic.

Entries are rounded down to 1/1024, so vectors are integers and so are their
moments:

1. Tasks add up sums and products without rounding, and Spark adds their parts.
   ``n * products - sums * sums`` is the scatter, ``n ** 2`` times the covariance.
2. Its characteristic polynomial is computed modulo many primes, dealt out as rows
   of a table: each residue matrix is reduced to Hessenberg form and expanded.
   Chinese remaindering joins the residues to the integer coefficients.
3. All roots are real, so the sign changes of the shifted polynomial count the
   roots above a point. Bisection isolates the largest and narrows them down to
   ``ROOT_BITS`` bits.
4. Inverse iteration with such a root finds its null space, the component, even
   where roots lie close together.

Only numbers that depend on the dimension reach the driver. Step 2 takes time with
the fourth power of the dimension, spread over the cluster by prime.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal, localcontext
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DecimalType, DoubleType, StructType

from portico.session import ensure_checkpoint_dir

SCALE = 1024
COMPONENTS = 8
EXACT = 2.0**20  # products of smaller integers add up exactly as doubles, 4096 at a time
ROWS = 4096
ROOT_BITS = 160
DIGITS = 80
PRIMES_PER_TASK = 32


class Whitening(NamedTuple):
    """What a fit has learned. ``sums`` are those of the scaled entries; each row of
    ``components`` is a unit vector and ``variances`` are theirs, in scaled units."""

    n: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray


def scaled_vectors(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows and scaled entries (whole doubles) of the usable vectors, by length."""
    lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    for length in np.unique(lengths[lengths > 0]):
        rows = np.flatnonzero(lengths == length)
        values = column.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).astype(np.float64)
        with np.errstate(over="ignore", invalid="ignore"):
            values = np.floor(values.reshape(-1, length) * SCALE)
        good = np.isfinite(values).all(1)
        if good.any():
            yield rows[good], values[good]


def as_integers(values: np.ndarray) -> np.ndarray:
    """Whole doubles as Python integers of any size."""
    return np.frompyfunc(int, 1, 1)(values)


def products(values: np.ndarray) -> np.ndarray:
    """Sum over the rows of entry times entry, as exact Python integers."""
    total = np.zeros((values.shape[1],) * 2, object)
    for i in range(0, len(values), ROWS):
        part = values[i:i + ROWS]
        exact = np.abs(part).max() < EXACT
        part = part if exact else as_integers(part)
        total = total + (as_integers(part.T @ part) if exact else part.T.dot(part))
    return total


def moments(vectors: DataFrame, vector: str) -> tuple[int, list[int], np.ndarray]:
    """Number, sums and sums of products of the vectors of the commonest length."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, tuple] = {}
        for batch in batches:
            for _, values in scaled_vectors(batch.column(0)):
                n, sums, squares = totals.get(values.shape[1], (0, 0, 0))
                totals[values.shape[1]] = (n + len(values), sums + as_integers(values).sum(0), squares + products(values))
        for length, (n, sums, squares) in totals.items():
            yield pa.RecordBatch.from_pydict({
                "length": [length] * length, "place": list(range(length)), "n": [n] * length,
                "sums": [[str(s), *map(str, row)] for s, row in zip(sums, squares)]}, pa.schema(
                    [("length", pa.int32()), ("place", pa.int32()), ("n", pa.int64()), ("sums", pa.list_(pa.string()))]))

    def join(parts: pa.Table) -> pa.Table:
        sums = [str(sum(map(int, column))) for column in zip(*parts.column("sums").to_pylist())]
        return parts.slice(0, 1).select(["length", "place"]).append_column(
            "n", pa.array([pc.sum(parts.column("n")).as_py()])).append_column("sums", pa.array([sums]))

    kind = "length int, place int, n long, sums array<string>"
    totals = (vectors.select(F.col(vector).cast("array<double>").alias("v")).mapInArrow(add, kind)
              .groupBy("length", "place").applyInArrow(join, kind))
    totals = totals.checkpoint()  # a row per length and place
    most = totals.agg(F.max(F.struct("n", "length"))).first()[0]
    if most is None:
        return 0, [], np.zeros((0, 0), object)
    rows = totals.where(F.col("length") == most.length).orderBy("place").collect()
    table = np.array([[int(s) for s in row.sums] for row in rows], object)
    return rows[0].n, table[:, 0].tolist(), table[:, 1:]


def primes_below(limit: int, product: int) -> list[int]:
    """Largest primes below ``limit`` (at most 2**31) whose product exceeds ``product``."""
    found, joined = [], 1
    while joined <= product:
        limit -= 1
        odd, twos = limit - 1, 0
        while odd % 2 == 0:
            odd, twos = odd // 2, twos + 1
        # these bases decide for every number below 3.2e9
        if limit % 2 and all((x := pow(base, odd, limit)) in (1, limit - 1) or any(
                (x := x * x % limit) == limit - 1 for _ in range(twos - 1)) for base in (2, 3, 5, 7)):
            found.append(limit)
            joined *= limit
    return found


def inverses(values: np.ndarray, primes: np.ndarray) -> np.ndarray:
    """Inverse of each value modulo its prime; zero for zero."""
    return np.array([pow(v, -1, p) if v else 0 for v, p in zip(values.tolist(), primes.tolist())], np.int64)


def characteristic_residues(matrix: np.ndarray, primes: np.ndarray) -> np.ndarray:
    """Coefficients of det(x - matrix), constant first, modulo each prime (row)."""
    p, size, each = primes[:, None], len(matrix), np.arange(len(primes))
    a = np.stack([(matrix % q).astype(np.int64) for q in primes.tolist()])
    for k in range(1, size - 1):
        pivot = k + (a[:, k:, k - 1] != 0).argmax(1)
        a[each, k], a[each, pivot] = a[each, pivot], a[each, k]
        a[each, :, k], a[each, :, pivot] = a[each, :, pivot], a[each, :, k]
        times = a[:, k + 1:, k - 1] * inverses(a[:, k, k - 1], primes)[:, None] % p
        a[:, k + 1:] = (a[:, k + 1:] - times[:, :, None] * a[:, k, None] % p[:, None]) % p[:, None]
        a[:, :, k] = (a[:, :, k] + (a[:, :, k + 1:] * times[:, None] % p[:, None]).sum(2)) % p
    polynomials = [np.zeros((len(primes), size + 1), np.int64)]
    polynomials[0][:, 0] = 1
    for k in range(size):
        following = np.roll(polynomials[k], 1, 1) - polynomials[k] * a[:, k, k, None] % p
        below = np.ones(len(primes), np.int64)
        for i in range(k - 1, -1, -1):
            below = below * a[:, i + 1, i] % primes
            following -= polynomials[i] * (below * a[:, i, k] % primes)[:, None] % p
        polynomials.append(following % p)
    return polynomials[-1]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Integer coefficients of det(x - matrix), constant first, for a matrix of
    Python integers without negative eigenvalues."""
    size = len(matrix)
    # with roots r of sum t, no coefficient exceeds the product of all 1 + r
    primes = primes_below(2**31, 2 * (int(np.trace(matrix)) // size + 2) ** size)

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            residues = characteristic_residues(matrix, batch.column(0).to_numpy())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(residues.tolist(), pa.list_(pa.int64()))],
                                             names=["prime", "residues"])

    dealt = spark.createDataFrame([(q,) for q in primes], "prime long").repartition(-(-len(primes) // PRIMES_PER_TASK))
    rows = dealt.mapInArrow(reduce, "prime long, residues array<long>").collect()
    joined, modulus = [0] * (size + 1), 1
    for prime, residues in rows:
        inverse = pow(modulus, -1, prime)
        joined = [c + modulus * ((r - c) * inverse % prime) for c, r in zip(joined, residues)]
        modulus *= prime
    return [c - modulus if 2 * c > modulus else c for c in joined]


def roots_above(polynomial: list[int], point: int) -> int:
    """How many roots lie above ``point``, if all roots are real: the sign changes of
    the polynomial shifted by it."""
    shifted = list(polynomial)
    for i in range(len(shifted) - 1):
        for j in range(len(shifted) - 2, i - 1, -1):
            shifted[j] += point * shifted[j + 1]
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(polynomial: list[int], count: int) -> list[int]:
    """The largest positive roots, repeated ones as often as they occur, each
    rounded up to a whole number. All roots must be real and none negative."""
    top = 1 << abs(polynomial[-2]).bit_length()
    known = {0: roots_above(polynomial, 0), top: 0}
    found = []
    for nth in range(1, min(count, known[0]) + 1):
        low = max(x for x, n in known.items() if n >= nth)
        high = min(x for x, n in known.items() if n < nth)
        while high - low > 1:
            middle = (low + high) // 2
            if known.get(low) == nth and known.get(high) == nth - 1:  # isolated: its sign tells the side
                value = 0
                for c in reversed(polynomial):
                    value = value * middle + c
                known[middle] = nth if value and (value > 0) == (nth % 2 == 0) else nth - 1
            else:
                known[middle] = roots_above(polynomial, middle)
            low, high = (middle, high) if known[middle] >= nth else (low, middle)
        found.append(high)
    return found


def null_vector(matrix: np.ndarray, start: list[int], others: list[np.ndarray]) -> np.ndarray:
    """Unit vector that a nearly singular symmetric matrix of Decimals maps nearly
    to zero, at right angles to ``others``."""
    size = len(matrix)
    system = np.column_stack([matrix, np.array([Decimal(s) for s in start], object)])
    least = max(abs(matrix).max(), Decimal(1)).scaleb(-DIGITS)
    for k in range(size):
        pivot = k + int(np.argmax(abs(system[k:, k])))
        system[[k, pivot]] = system[[pivot, k]]
        if abs(system[k, k]) < least:
            system[k, k] = least
        system[k + 1:, k:] -= np.outer(system[k + 1:, k] / system[k, k], system[k, k:])
    solution = np.zeros(size, object)
    for k in range(size - 1, -1, -1):
        solution[k] = (system[k, -1] - system[k, k + 1:-1].dot(solution[k + 1:])) / system[k, k]
    solution = solution / abs(solution).max()
    for other in [*others, *others]:
        solution = solution - other * other.dot(solution)
    return solution / solution.dot(solution).sqrt()


def principal_components(matrix: np.ndarray, polynomial: list[int], count: int) -> tuple[list[Decimal], np.ndarray]:
    """Largest eigenvalues and their unit vectors (rows), for a symmetric matrix of
    Python integers and its characteristic polynomial."""
    size = len(matrix)
    shift = max(ROOT_BITS - abs(polynomial[-2]).bit_length(), 0)
    roots = largest_roots([c << shift * (size - i) for i, c in enumerate(polynomial)], count)
    random, vectors = np.random.default_rng(0), []
    with localcontext() as context:
        context.prec = 2 * DIGITS
        for k, root in enumerate(roots):
            near = np.frompyfunc(Decimal, 1, 1)(matrix * (1 << shift) - np.diag([root] * size).astype(object))
            same = [v for r, v in zip(roots, vectors) if r - root <= 1]
            vectors.append(null_vector(near, random.integers(1, 1000, size).tolist(), same))
        return [Decimal(r) / (1 << shift) for r in roots], np.array(vectors, np.float64).reshape(-1, size)


def fit_whitening(vectors: DataFrame, vector: str = "embedding", components: int = COMPONENTS) -> Whitening:
    """Components of the vectors by falling variance, at most ``components``.

    Vectors that are null, empty or hold null or non-finite entries are left out,
    also those with another length than most (the greater length on a tie).
    Directions without variance are no components, so equal vectors, or none at
    all, have none.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    n, sums, squares = moments(vectors, vector)
    if not n:
        return Whitening(0, [], np.zeros((0, 0)), np.zeros(0), np.zeros(0))
    scatter = n * squares - np.multiply.outer(np.array(sums, object), np.array(sums, object))
    polynomial = characteristic_polynomial(vectors.sparkSession, scatter)
    roots, found = principal_components(scatter, polynomial, components)
    trace = int(np.trace(scatter))
    return Whitening(n, sums, found, np.array([float(r / n / n) for r in roots]), np.array([float(r / trace) for r in roots]))


def centred(model: Whitening, values: np.ndarray) -> np.ndarray:
    """``n`` times each scaled entry less the sum, exact: as 64-bit integers if
    their squares add up within these, else as Python integers."""
    largest = model.n * int(np.abs(values).max(initial=0)) + max(map(abs, model.sums))
    if largest**2 * values.shape[1] < 2**63:
        return model.n * values.astype(np.int64) - np.array(model.sums, np.int64)
    return model.n * as_integers(values) - np.array(model.sums, object)


def project(model: Whitening, differences: np.ndarray) -> np.ndarray:
    """Whitened coordinates of centred vectors."""
    return (differences / model.n).astype(np.float64) @ model.components.T / np.sqrt(model.variances)


def whiten(vectors: DataFrame, model: Whitening, vector: str = "embedding") -> DataFrame:
    """Rows of ``vectors`` that the fit can use, with ``whitened`` (a coordinate per
    component) and ``deviation`` added.

    ``deviation`` is the squared distance of ``n`` times the scaled vector from the
    sums, exact; null beyond 38 digits. Columns of ``vectors`` with these names are
    replaced.
    """
    kept = [c for c in vectors.columns if c not in ("whitened", "deviation")]
    source = vectors.select(*kept, F.col(vector).cast("array<double>").alias("_vector"))
    decimal = pa.decimal128(38, 0)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, values in scaled_vectors(batch.column(len(kept))):
                if values.shape[1] != len(model.sums):
                    continue
                differences = centred(model, values)
                squares = (differences * differences).sum(1)
                if squares.dtype == object:
                    squares = pa.array([Decimal(s) if s < 10**38 else None for s in squares], decimal)
                else:
                    squares = pa.array(squares).cast(decimal)
                own = batch.select(kept).take(pa.array(rows))
                yield pa.RecordBatch.from_arrays(
                    [*own.columns, pa.array(list(project(model, differences)), pa.list_(pa.float64())), squares],
                    names=[*kept, "whitened", "deviation"])

    schema = StructType(list(source.schema.fields)[:-1]).add("whitened", ArrayType(DoubleType())).add(
        "deviation", DecimalType(38, 0))
    return source.mapInArrow(apply, schema)


def identity_error(whitened: DataFrame, model: Whitening) -> float:
    """Largest absolute entry of the covariance of all ``whitened`` rows less the
    identity. Their mean is zero, as they were centred before."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(model.components),) * 2)
        for batch in batches:
            rows = batch.column(0).flatten().to_numpy().reshape(len(batch), -1)
            total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["place", "total"])

    if not len(model.components):
        return 0.0
    sums = whitened.select("whitened").mapInArrow(add, "place long, total double").groupBy("place").agg(F.sum("total")).collect()
    covariance = np.zeros(len(sums))
    for place, total in sums:
        covariance[place] = total / model.n
    return float(np.abs(covariance.reshape(len(model.components), -1) - np.eye(len(model.components))).max())
