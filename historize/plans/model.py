"""The banking model over one set of sources, built lazily and once.

``BankingModel`` reads the five sources from a folder (optionally only the
rows landed before a cutoff), and exposes the curated tables, the gold
dimensions, bridge and fact as DataFrames.  Each gold table is computed on
first use and reused afterwards; the keyed dimensions are checkpoint-backed,
so reuse never recomputes their surrogate keys.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from historize.plans import curate, gold
from historize.sources.banking import landed_before, read_sources


class BankingModel:
    def __init__(
        self,
        spark: SparkSession,
        source_dir: str | None = None,
        cutoff: str | None = None,
        sources: dict[str, DataFrame] | None = None,
    ):
        self.spark = spark
        self.source_dir = source_dir
        self.cutoff = cutoff
        self._given = sources

    @cached_property
    def all_sources(self) -> dict[str, DataFrame]:
        return self._given if self._given is not None else read_sources(self.spark, self.source_dir)

    @cached_property
    def sources(self) -> dict[str, DataFrame]:
        """The sources this model is built from (before the cutoff, if any)."""
        if self.cutoff is None:
            return self.all_sources
        return {n: landed_before(df, self.cutoff) for n, df in self.all_sources.items()}

    # curated zone
    @cached_property
    def accounts(self) -> DataFrame:
        return curate.curate_accounts(self.sources["accounts"])

    @cached_property
    def account_details(self) -> DataFrame:
        return curate.curate_account_details(self.sources["account_details"])

    @cached_property
    def links(self) -> DataFrame:
        return curate.curate_person_links(self.sources["person"])

    @cached_property
    def profile(self) -> DataFrame:
        return curate.curate_person_profile(self.sources["person_profile"])

    @cached_property
    def iden(self) -> DataFrame:
        return curate.curate_person_iden(self.sources["person_iden"])

    def curated(self, name: str) -> DataFrame:
        return {
            "accounts": self.accounts,
            "account_details": self.account_details,
            "person": self.links,
            "person_profile": self.profile,
            "person_iden": self.iden,
        }[name]

    @cached_property
    def rejects(self) -> DataFrame:
        return curate.rejects(self.sources)

    # gold zone
    @cached_property
    def dim_person(self) -> DataFrame:
        return gold.dim_person(self.profile)

    @cached_property
    def dim_account(self) -> DataFrame:
        return gold.dim_account(self.accounts, self.account_details)

    @cached_property
    def dim_person_iden(self) -> DataFrame:
        return gold.dim_person_iden(self.iden, self.dim_person)

    @cached_property
    def bridge(self) -> DataFrame:
        # Curated links are distinct per (person_id, acc_no) and a rebuilt
        # dimension has one current version per key, so the pairs are unique
        # without a further distinct (and its shuffle).
        return gold.bridge(self.links, self.dim_person, self.dim_account, distinct=False)

    def fact(self, as_of) -> DataFrame:
        return gold.fact_snapshot(self.bridge, self.dim_person, self.dim_account, as_of)
