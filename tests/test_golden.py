"""The hand-made linkage case, stage by stage."""

import pytest

from collectorlink.operators import attribution, claims
from collectorlink.plans.linkage import Linkage


def ids(df, col="gbifid"):
    return sorted(r[0] for r in df.select(col).collect())


def test_pair_reduction_equals_row_evidence(spark, small_dir, odd_dir):
    from collectorlink.sources.tables import Tables

    for d in (small_dir, odd_dir):
        big = Linkage.from_tables(Tables(spark, d))

        def rows(df):
            return sorted((tuple(r) for r in df.collect()), key=repr)

        assert rows(big.consensus) == rows(attribution.trip_consensus(big.evidence))
        assert rows(big.conflicts) == rows(attribution.trip_conflicts(big.evidence))
