"""Fuzzy matching of free-text regions to official region names."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, when

from casemill.functions.similarity import token_set_similarity
from casemill.schema import UNKNOWN

# The sixteen official region names. Ties in similarity score are broken by list order.
OFFICIAL_REGIONS = (
    "Ashanti Region",
    "Greater Accra Region",
    "Northern Region",
    "Volta Region",
    "Central Region",
    "Western Region",
    "Upper West Region",
    "Upper East Region",
    "Oti Region",
    "Savannah Region",
    "Bono East Region",
    "Western North Region",
    "Brong Ahafo Region",
    "North East Region",
    "Ahafo Region",
    "Eastern Region",
)

_SPELLING_CACHE_SIZE = 100_000


@dataclass(frozen=True)
class RegionRule:
    """Fuzzy matching rule that maps a normalized spelling to an official region name.

    A name whose tokens all occur in the spelling scores 100, so ``Western North Region`` ties with ``Western
    Region``, which wins on list order. Set ``exact_first`` to preserve exact matches.
    """

    names: Sequence[str] = OFFICIAL_REGIONS
    threshold: float = 80
    exact_first: bool = False

    def closest(self, spelling: Column) -> Column:
        """Return a struct of the best-matching ``name`` and its ``score``, both null for a null spelling.

        Each task caches the match for each distinct spelling, so the rule needs no shuffle, join or second
        scan, is unaffected by skew, and works unchanged on streaming DataFrames.
        """
        names = tuple(self.names)

        @arrow_udf("name string, score double")
        def closest_region(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            @lru_cache(maxsize=_SPELLING_CACHE_SIZE)
            def find_best_match(text: str) -> tuple[str, float]:
                return max(
                    ((name, token_set_similarity(text, name)) for name in names),
                    key=lambda match: match[1],
                )

            match_type = pa.struct([("name", pa.string()), ("score", pa.float64())])
            for batch in batches:
                unique_spellings = pc.unique(batch).drop_null()
                matches = pa.array(
                    [find_best_match(text) for text in unique_spellings.to_pylist()],
                    match_type,
                )
                yield matches.take(pc.index_in(batch, unique_spellings))

        return closest_region(spelling)

    def correct(self, spelling: Column, match: Column | None = None) -> Column:
        """Return the closest name if it meets the threshold, else Unknown. Pass ``match`` if already computed."""
        match = self.closest(spelling) if match is None else match
        region = when(match["score"] >= self.threshold, match["name"]).otherwise(
            UNKNOWN
        )
        return (
            when(spelling.isin(*self.names), spelling).otherwise(region)
            if self.exact_first
            else region
        )


STANDARD_REGION_RULE = RegionRule()
