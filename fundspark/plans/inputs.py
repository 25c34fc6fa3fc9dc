"""Access to the raw and cleaned tables of one data folder.

A job builds one ``Inputs`` and asks for the tables it needs; each cleaned
table is defined once per job. The clean prices and clean trades feed many
branches of a job (as-of price lookups, last prices, the global last date),
and their plans hold windows and a scalar subquery that Spark would
otherwise re-run in every branch, so they are written once per job as
Parquet tables in the session's shared folder: a reliable copy that also cuts the lineage, so a lost executor
re-reads it instead of recomputing the cleaning.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from fundspark.operators import cleaning as C
from fundspark.operators import metrics as M
from fundspark.sources.raw import read_raw
from fundspark.sources.sinks import written_once


class Inputs:
    """Raw and cleaned tables of the folder ``data_dir``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def raw(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.data_dir, name)

    @cached_property
    def funds(self) -> DataFrame:
        return C.clean_funds(self.raw("fund_master"))

    @cached_property
    def nav(self) -> DataFrame:
        return written_once(C.clean_nav(self.raw("nav_quotes")), "clean_nav", bucket_by="amfi_code")

    @cached_property
    def returns(self) -> DataFrame:
        return M.analytics_returns(self.nav)

    @cached_property
    def indices(self) -> DataFrame:
        return C.clean_benchmarks(self.raw("index_closes"))

    @cached_property
    def trades(self) -> DataFrame:
        return written_once(self.trades_read_once, "clean_trades")

    @property
    def trades_read_once(self) -> DataFrame:
        """The clean trades for a job that has one branch over them: writing a copy would only take time."""
        return C.clean_transactions(self.raw("investor_trades"))

    @cached_property
    def performance(self) -> DataFrame:
        return C.clean_performance(self.raw("scheme_returns"))

    @cached_property
    def aum(self) -> DataFrame:
        return C.clean_house_aum(self.raw("house_aum"))

    @cached_property
    def sip(self) -> DataFrame:
        return C.clean_sip(self.raw("sip_monthly"))

    @cached_property
    def flows(self) -> DataFrame:
        return C.clean_category_flows(self.raw("category_flows"))

    @cached_property
    def folios(self) -> DataFrame:
        return C.clean_folios(self.raw("folio_counts"))

    @cached_property
    def holdings(self) -> DataFrame:
        return C.clean_holdings(self.raw("fund_holdings"))

    def cleaned(self, name: str) -> DataFrame:
        """The cleaned form of raw table ``name``."""
        return {
            "fund_master": lambda: self.funds,
            "nav_quotes": lambda: self.nav,
            "index_closes": lambda: self.indices,
            "investor_trades": lambda: self.trades,
            "scheme_returns": lambda: self.performance,
            "house_aum": lambda: self.aum,
            "sip_monthly": lambda: self.sip,
            "category_flows": lambda: self.flows,
            "folio_counts": lambda: self.folios,
            "fund_holdings": lambda: self.holdings,
        }[name]()
