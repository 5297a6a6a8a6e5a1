"""Route XML files to target tables by file name."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.sources.records import xml_product_tags, xml_reps, xml_txns


@dataclass(frozen=True, kw_only=True)
class XmlFiles(ABC):
    """Base class for XML file sources, independent of where the files are stored.

    Files whose name contains ``rep_marker`` are routed to reps, the rest to products and customers.
    Names containing ``sales_marker`` are also routed to sales; for rep files this requires
    ``mixed_files``. With ``any_depth``, a record's fields are matched at any nesting depth.
    """

    rep_marker: str = "pharmaReps"
    sales_marker: str = "pharmaSalesTxn"
    mixed_files: bool = True
    any_depth: bool = False

    @property
    def feeds_reps(self) -> Column:
        return F.col("source_file").contains(self.rep_marker)

    @property
    def feeds_sales(self) -> Column:
        has_sales_marker = F.col("source_file").contains(self.sales_marker)
        return (
            has_sales_marker
            if self.mixed_files
            else has_sales_marker & ~self.feeds_reps
        )

    def pinned(self) -> XmlFiles:
        """Return a source pinned to the current files, so repeated reads are consistent."""
        return self

    def reps(self) -> DataFrame:
        """Read raw records from the rep files."""
        return self._records(
            partial(xml_reps, any_depth=self.any_depth), self.feeds_reps
        )

    def txns(self, file_filter: Column | None = None) -> DataFrame:
        """Read raw transactions from files matching ``file_filter`` (default: non-rep files).

        ``file_filter`` is a predicate on ``source_file``; excluded files are not parsed.
        """
        file_filter = ~self.feeds_reps if file_filter is None else file_filter
        return self._records(partial(xml_txns, any_depth=self.any_depth), file_filter)

    def product_tags(self) -> DataFrame:
        """Read product tags at any depth from the non-rep files."""
        return self._records(xml_product_tags, ~self.feeds_reps)

    @abstractmethod
    def _records(
        self, reader: Callable[..., DataFrame], file_filter: Column
    ) -> DataFrame:
        """Apply ``reader`` to the documents matching ``file_filter``."""
