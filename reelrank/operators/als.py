"""Explicit-feedback matrix factorisation by alternating least squares.

The fit minimises the squared errors of the dot products plus, for each id, ``reg`` times its
number of ratings times its vector's squared L2 norm (Zhou et al., "Large-scale parallel
collaborative filtering", 2008).

``pyspark.ml``'s estimator has the same objective but does not suit this service: it requires
32-bit ids, it cannot warm-start from given vectors or solve one side alone, and it sends
all ratings of one movie to one task. Here each half-step is a join and a cogroup. Ratings are
partitioned into blocks of bounded size, a vector is sent once to each block that needs it, and
an id with too many ratings for one block is split and its normal equations are summed.

The vector copies shuffled in a half-step are several times the size of the model, so the blocks
are solved in waves (sequential batches) and each wave's copies are freed when it ends. The vectors
that a half-step replaces are freed too, so disk usage does not grow with the number of iterations.
"""

import math
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager, nullcontext
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrow_udf,
    avg,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    size,
    sqrt,
    transform,
    when,
    xxhash64,
)

from reelrank.functions.vectors import from_bytes, from_matrix, to_bytes, to_matrix
from reelrank.operators.joins import lookup_join, semi_join, union_by_name
from reelrank.runtime import (
    MAX_TASKS_PER_CORE,
    cached,
    core_count,
    partition_round_robin,
    materialise,
    staged,
    wave_count,
)

ITERATIONS = 5
SEED = 42

# Budget of vector elements per block in single precision (half as many in double): 128 MiB.
BLOCK_VALUES = 2**25
# Maximum number of a split id's partial equations that one task sums.
FAN_IN = 32
_CHUNK_VALUES = 2**20
_START_NOISE = 0.3
_PRECISIONS = {
    "array<float>": np.dtype(np.float32),
    "array<double>": np.dtype(np.float64),
}


@dataclass(frozen=True)
class ALSParams:
    """The number of latent factors and the regularisation strength. Both must be positive."""

    factors: int = 200
    reg: float = 0.1

    def __post_init__(self) -> None:
        if self.factors < 1 or self.reg <= 0:
            raise ValueError(
                "A model needs at least one factor and a positive regularisation."
            )


@dataclass(frozen=True)
class FactorModel:
    """``users`` has ``(uid, features)`` and ``movies`` has ``(mid, features)``; fitted models add ``n_ratings``."""

    users: DataFrame
    movies: DataFrame


def fit(
    ratings: DataFrame,
    params: ALSParams = ALSParams(),
    iterations: int = ITERATIONS,
    seed: int = SEED,
) -> FactorModel:
    """Fit a model on all ``(uid, mid, score)`` rows, including duplicates."""
    return fit_multiple(ratings, [params], iterations, seed)


def fit_multiple(
    ratings: DataFrame,
    settings: Sequence[ALSParams],
    iterations: int = ITERATIONS,
    seed: int = SEED,
) -> FactorModel:
    """Fit one independent model per parameter set, sharing the passes over the ratings.

    ``features`` holds the models' vectors concatenated, at the slices given by :func:`spans`.
    """
    with trial_fit(ratings, settings, iterations, seed) as model:
        return _materialise_model(model)


@contextmanager
def trial_fit(
    ratings: DataFrame,
    settings: Sequence[ALSParams],
    iterations: int = ITERATIONS,
    seed: int = SEED,
) -> Iterator[FactorModel]:
    """Yield a temporary :func:`fit_multiple` model whose data is removed from disk when the context exits."""
    features = concat(
        *(_initial_vector(params.factors, seed) for params in settings)
    ).cast("array<float>")
    with staged(_aggregate_weighted_pairs(ratings)) as pairs:
        means = (
            pairs.groupBy("mid")
            .agg(avg("score").alias("mean"))
            .repartition(core_count(pairs))
        )
        with _run_als_iterations(
            pairs, means.select("mid", features.alias("features")), settings, iterations
        ) as model:
            yield model


def refit(
    ratings: DataFrame,
    movies: DataFrame,
    reg: float = ALSParams.reg,
    iterations: int = ITERATIONS,
) -> FactorModel:
    """Warm-start a fit from the given movie vectors, in double precision. A rated movie without one starts at zero."""
    n_factors = vector_length(movies)
    features = coalesce(
        col("features").cast("array<double>"), array_repeat(lit(0.0), n_factors)
    )
    with staged(_aggregate_weighted_pairs(ratings)) as pairs:
        start = (
            pairs.select("mid")
            .distinct()
            .join(movies, "mid", "left")
            .select("mid", features.alias("features"))
        )
        with _run_als_iterations(
            pairs, start, [ALSParams(n_factors, reg)], iterations
        ) as model:
            return _materialise_model(model)


def fold_in(
    ratings: DataFrame, movies: DataFrame, reg: float = ALSParams.reg
) -> DataFrame:
    """Solve for user vectors with the movie vectors fixed. Ratings of movies without a vector are ignored."""
    settings = [ALSParams(vector_length(movies), reg)]
    vector_type = "array<double>"
    with ExitStack() as stack:
        pairs = stack.enter_context(
            staged(
                _aggregate_weighted_pairs(
                    lookup_join(ratings, movies.select("mid"), ["mid"], "left_semi")
                )
            )
        )
        user_blocks = stack.enter_context(
            _cache_rating_blocks(pairs, "uid", "mid", settings, vector_type)
        )
        users = user_blocks.solve(
            _pack_vectors(semi_join(movies, pairs, ["mid"]), vector_type), stack
        )
        return materialise(_unpack_vectors(users, vector_type))


def spans(settings: Sequence[ALSParams]) -> list[slice]:
    """Return the slice of ``features`` that holds each parameter set's vector."""
    ends = np.cumsum([params.factors for params in settings]).tolist()
    return [slice(end - params.factors, end) for params, end in zip(settings, ends)]


def vector_length(vectors: DataFrame) -> int:
    """Return the common length of the ``features`` vectors, or 1 if the DataFrame is empty."""
    first_row = vectors.select(size("features")).first()
    return first_row[0] if first_row else 1


def vector_bytes(vectors: DataFrame) -> int:
    """Return the size of one ``features`` vector in bytes."""
    return vector_length(vectors) * (
        4 if dict(vectors.dtypes)["features"] == "array<float>" else 8
    )


def _aggregate_weighted_pairs(ratings: DataFrame) -> DataFrame:
    """Collapse duplicate ``(uid, mid)`` pairs to their mean score weighted by their count, which gives the same fit."""
    return ratings.groupBy("uid", "mid").agg(
        count("*").alias("weight"), avg("score").alias("score")
    )


def _initial_vector(factors: int, seed: int) -> Column:
    """Initialise a movie vector: the square root of its mean score, then small noise determined by its id and the seed."""
    scale = _START_NOISE * math.sqrt(3 / factors) / 2**63
    return transform(
        sequence(lit(1), lit(factors)),
        lambda dim: when(dim == 1, sqrt(F.abs("mean"))).otherwise(
            xxhash64("mid", dim, lit(seed)) * scale
        ),
    )


def _materialise_model(model: FactorModel) -> FactorModel:
    return FactorModel(materialise(model.users), materialise(model.movies))


def _pack_vectors(vectors: DataFrame, vector_type: str) -> DataFrame:
    def pack(features: pa.Array) -> pa.Array:
        return to_bytes(to_matrix(features).astype(_PRECISIONS[vector_type]))

    return vectors.withColumn("features", arrow_udf(pack, "binary")("features"))


def _unpack_vectors(vectors: DataFrame, vector_type: str) -> DataFrame:
    def unpack(features: pa.Array) -> pa.Array:
        return from_matrix(from_bytes(features, _PRECISIONS[vector_type]))

    return vectors.withColumn("features", arrow_udf(unpack, vector_type)("features"))


@contextmanager
def _run_als_iterations(
    pairs: DataFrame, start: DataFrame, settings: Sequence[ALSParams], iterations: int
) -> Iterator[FactorModel]:
    """Run ALS from the movie vectors in ``start`` and yield the final model in the same precision."""
    if iterations < 1:
        raise ValueError("A fit needs at least one iteration.")
    vector_type = start.schema["features"].dataType.simpleString()
    with (
        _cache_rating_blocks(pairs, "uid", "mid", settings, vector_type) as user_blocks,
        _cache_rating_blocks(
            pairs, "mid", "uid", settings, vector_type
        ) as movie_blocks,
        ExitStack() as user_stack,
        ExitStack() as movie_stack,
    ):
        movies = movie_stack.enter_context(staged(_pack_vectors(start, vector_type)))
        for _ in range(iterations):
            user_stack.close()
            users = user_blocks.solve(movies, user_stack)
            movie_stack.close()
            movies = movie_blocks.solve(users, movie_stack)
        yield FactorModel(
            _unpack_vectors(users, vector_type), _unpack_vectors(movies, vector_type)
        )


@dataclass(frozen=True)
class _RatingBlocks:
    """Ratings partitioned into blocks, to solve for the ``own`` ids' vectors with the ``other`` ids' vectors fixed."""

    own: str
    other: str
    settings: Sequence[ALSParams]
    dtype: np.dtype
    rows: DataFrame
    needs: DataFrame
    cores: int
    n_tasks: int
    n_waves: int
    most_parts: int

    def solve(self, fixed_vectors: DataFrame, stack: ExitStack) -> DataFrame:
        """Run a half-step on packed vectors. Return ``(own id, n_ratings, features)``, stored until ``stack`` is closed."""
        required = self.needs.join(
            fixed_vectors.select(col(self.other).alias("needed"), "features"), "needed"
        )
        with (
            staged(required) if self.n_waves > 1 else nullcontext(required)
        ) as routed_vectors:
            results = union_by_name(
                *(
                    stack.enter_context(staged(self._wave(routed_vectors, i)))
                    for i in range(self.n_waves)
                )
            )
        solved = results.filter(col("part").isNull()).select(
            "id", "n_ratings", "features"
        )
        if self.most_parts > 1:
            partials = results.filter(col("part").isNotNull()).drop("features")
            split_vectors = stack.enter_context(
                staged(
                    _solve_split_ids(
                        partials, self.most_parts, self.settings, self.dtype
                    )
                )
            )
            solved = solved.unionByName(split_vectors)
        return solved.withColumnRenamed("id", self.own)

    def _wave(self, routed_vectors: DataFrame, wave_index: int) -> DataFrame:
        """Solve the blocks of one wave. Tasks are assigned to waves round-robin, in groups of one task per core."""
        settings, dtype = self.settings, self.dtype

        def is_in_wave(block_column: str) -> Column:
            return (
                floor(col(block_column) % self.n_tasks / self.cores) % self.n_waves
                == wave_index
            )

        replicated = routed_vectors.select(
            explode("to_blocks").alias("to_block"), "needed", "features"
        )
        schema = "id bigint, n_ratings bigint, features binary, part bigint, equations array<double>"
        return (
            self.rows.filter(is_in_wave("block"))
            .groupBy("task", "block")
            .cogroup(
                partition_round_robin(
                    replicated.filter(is_in_wave("to_block")), "to_block", self.n_tasks
                ).groupBy("task", "to_block")
            )
            .applyInArrow(
                lambda ratings, vectors: _solve_block(
                    ratings, vectors, settings, dtype
                ),
                schema,
            )
        )


@contextmanager
def _cache_rating_blocks(
    pairs: DataFrame,
    own: str,
    other: str,
    settings: Sequence[ALSParams],
    vector_type: str,
) -> Iterator[_RatingBlocks]:
    """Shuffle the ratings into blocks once and cache them for the duration of the fit."""
    total_factors = spans(settings)[-1].stop
    dtype = _PRECISIONS[vector_type]
    rows_per_block = max(2, 4 * BLOCK_VALUES // (total_factors * dtype.itemsize))
    pairs = pairs.select(
        col(own).cast("bigint").alias("id"),
        col(other).cast("bigint").alias("other"),
        "weight",
        "score",
    )
    id_counts = (
        pairs.groupBy("id")
        .count()
        .withColumn("parts", ceil(col("count") / rows_per_block))
    )
    n_pairs, max_parts = id_counts.agg(F.sum("count"), F.max("parts")).fillna(0).first()
    cores = core_count(pairs)
    n_blocks = cores * (n_pairs // (cores * rows_per_block) + 1)
    if max_parts > 1:
        pairs = lookup_join(
            pairs,
            materialise(id_counts.filter(col("parts") > 1).drop("count")),
            ["id"],
            "left",
        )
        pairs = pairs.withColumn("part", pmod(F.hash("other"), "parts")).drop("parts")
    else:
        pairs = pairs.withColumn("part", lit(None).cast("bigint"))
    block = (pmod(xxhash64("id"), lit(n_blocks)) + coalesce("part", lit(0))) % n_blocks
    n_tasks = min(n_blocks, MAX_TASKS_PER_CORE * cores)
    partitioned = partition_round_robin(
        pairs.withColumn("block", block), "block", n_tasks
    )
    routing_table = partitioned.groupBy(col("other").alias("needed")).agg(
        collect_set("block").alias("to_blocks")
    )
    with cached(partitioned), cached(routing_table):
        n_copies = routing_table.agg(F.sum(size("to_blocks"))).first()[0] or 0
        n_waves = min(
            wave_count(n_copies * total_factors * dtype.itemsize), n_tasks // cores
        )
        yield _RatingBlocks(
            own,
            other,
            settings,
            dtype,
            partitioned,
            routing_table,
            cores,
            n_tasks,
            n_waves,
            max_parts,
        )


def _solve_split_ids(
    partials: DataFrame, max_parts: int, settings: Sequence[ALSParams], dtype: np.dtype
) -> DataFrame:
    """Tree-aggregate the partial normal equations of split ids, then solve them."""

    def sum_partials(group: pa.Table) -> pa.Table:
        return pa.table(
            {
                "id": group["id"][:1],
                "n_ratings": [group["n_ratings"].to_numpy().sum()],
                "part": group["part"][:1],
                "equations": from_matrix(
                    to_matrix(group["equations"]).sum(axis=0, keepdims=True)
                ),
            }
        )

    def solve(group: pa.Table) -> pa.Table:
        total = sum_partials(group)
        vector = _solve_normal_equations(
            to_matrix(total["equations"])[0], total["n_ratings"][0].as_py(), settings
        )
        return total.select(["id", "n_ratings"]).append_column(
            "features", to_bytes(vector[None, :].astype(dtype))
        )

    while max_parts > FAN_IN:
        regrouped = partials.withColumn("part", floor(col("part") / FAN_IN))
        partials = regrouped.groupBy("id", "part").applyInArrow(
            sum_partials, partials.schema
        )
        max_parts = -(-max_parts // FAN_IN)
    return partials.groupBy("id").applyInArrow(
        solve, "id bigint, n_ratings bigint, features binary"
    )


def _solve_block(
    ratings: pa.Table, vectors: pa.Table, settings: Sequence[ALSParams], dtype: np.dtype
) -> pa.Table:
    """Return the vector of each id whose ratings are all in the block, and the partial equations of each split id."""
    ratings = ratings.sort_by([("id", "ascending"), ("other", "ascending")])
    fixed_vectors = from_bytes(vectors["features"], dtype)
    fixed_ids = vectors["needed"].to_numpy()
    sort_order = np.argsort(fixed_ids)
    vector_indices = sort_order[
        np.searchsorted(fixed_ids, ratings["other"].to_numpy(), sorter=sort_order)
    ]
    weights = ratings["weight"].to_numpy()
    scores = ratings["score"].to_numpy()
    ids, starts, lengths = np.unique(
        ratings["id"].to_numpy(), return_index=True, return_counts=True
    )
    n_ratings = np.add.reduceat(weights, starts)
    parts = ratings["part"].take(starts)
    is_split = parts.is_valid().to_numpy()

    def build_least_squares(
        row_indices: np.ndarray, span: slice
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the weighted design matrix and target for the given ratings, batched if the indices are 2-D."""
        sqrt_weights = np.sqrt(weights[row_indices])[..., None]
        return (
            fixed_vectors[vector_indices[row_indices], span] * sqrt_weights,
            scores[row_indices][..., None] * sqrt_weights,
        )

    def build_normal_equations(
        id_index: int, span: slice, chunk_rows: int
    ) -> np.ndarray:
        """Accumulate one id's normal equations in chunks, so a large design matrix is never fully in memory."""
        chunks = np.split(
            starts[id_index] + np.arange(lengths[id_index]),
            range(chunk_rows, lengths[id_index], chunk_rows),
        )
        systems = (build_least_squares(row_indices, span) for row_indices in chunks)
        return sum(
            np.hstack([design.T @ design, design.T @ target])
            for design, target in systems
        ).ravel()

    solved = np.zeros((len(ids), fixed_vectors.shape[1]), dtype=fixed_vectors.dtype)
    equations: list[list[np.ndarray]] = [[] for _ in np.flatnonzero(is_split)]
    for params, span in zip(settings, spans(settings)):
        chunk_rows = max(params.factors, _CHUNK_VALUES // params.factors)
        exceeds_chunk = lengths > chunk_rows
        for length in np.unique(lengths[~is_split & ~exceeds_chunk]):
            same_length = np.flatnonzero((lengths == length) & ~is_split)
            ids_per_chunk = chunk_rows // length
            for id_indices in np.split(
                same_length, range(ids_per_chunk, len(same_length), ids_per_chunk)
            ):
                row_indices = starts[id_indices, None] + np.arange(length)
                solved[id_indices, span] = _solve_ridge(
                    *build_least_squares(row_indices, span),
                    params.reg * n_ratings[id_indices],
                )
        for id_index in np.flatnonzero(exceeds_chunk & ~is_split):
            summed = build_normal_equations(id_index, span, chunk_rows)
            solved[id_index, span] = _solve_normal_equations(
                summed, n_ratings[id_index], [params]
            )
        for id_equations, id_index in zip(equations, np.flatnonzero(is_split)):
            id_equations.append(build_normal_equations(id_index, span, chunk_rows))
    equations_iter = iter(equations)
    equations_per_id = [
        np.concatenate(next(equations_iter)) if split else None for split in is_split
    ]
    return pa.table(
        {
            "id": ids,
            "n_ratings": n_ratings,
            "features": to_bytes(solved),
            "part": parts,
            "equations": pa.array(equations_per_id, pa.list_(pa.float64())),
        }
    )


def _solve_ridge(
    design: np.ndarray, target: np.ndarray, penalty: np.ndarray
) -> np.ndarray:
    """Solve a batch of ridge regressions.

    Most users have far fewer ratings than the model has factors. For them the equivalent
    dual form, with one unknown per rating, is solved, which is thousands of times cheaper.
    """
    _, n_rows, n_factors = design.shape
    transposed = design.transpose(0, 2, 1)
    diagonal = penalty[:, None, None] * np.eye(min(n_rows, n_factors))
    if n_rows < n_factors:
        return (transposed @ np.linalg.solve(design @ transposed + diagonal, target))[
            ..., 0
        ]
    return np.linalg.solve(transposed @ design + diagonal, transposed @ target)[..., 0]


def _solve_normal_equations(
    equations: np.ndarray, n_ratings: int, settings: Sequence[ALSParams]
) -> np.ndarray:
    """Solve each parameter set's normal equations, stored as an augmented matrix flattened in row-major order."""
    ends = np.cumsum([params.factors * (params.factors + 1) for params in settings])
    vectors = []
    for params, values in zip(settings, np.split(equations, ends[:-1])):
        system = values.reshape(params.factors, -1)
        vectors.append(
            np.linalg.solve(
                system[:, :-1] + params.reg * n_ratings * np.eye(len(system)),
                system[:, -1],
            )
        )
    return np.concatenate(vectors)
