"""Explainable scraper detection over web access logs, written as Spark jobs."""

from trawlwatch.config import Config, KnownBots, RiskBands, Thresholds, load_config
from trawlwatch.sources.warehouse import Warehouse

__all__ = ["Config", "KnownBots", "RiskBands", "Thresholds", "Warehouse", "load_config"]
