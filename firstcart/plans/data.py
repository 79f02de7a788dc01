"""Input tables and the derived DataFrames shared by most jobs."""

from functools import cached_property

from pyspark.sql import DataFrame

from firstcart.operators.customers import distinct_ids
from firstcart.operators.outcomes import build_customer_outcomes
from firstcart.operators.purchases import find_buyers, first_purchases
from firstcart.sources.tables import Tables


class CampaignData(Tables):
    """``Tables`` extended with lazily computed derived DataFrames."""

    @cached_property
    def directory_size(self) -> int:
        """The number of rows in ``client_cards``."""
        return self.client_cards.count()

    @cached_property
    def buyers(self) -> DataFrame:
        """Each ``push_id`` with at least one online purchase. May include a null ID."""
        return find_buyers(self.client_cards, self.receipts, self.online_sales)

    @cached_property
    def first_purchases(self) -> DataFrame:
        """``first_purchase_at`` and ``known_at`` for each buyer with a non-null ID."""
        return first_purchases(self.client_cards, self.receipts, self.online_sales)

    @cached_property
    def outcomes(self) -> DataFrame:
        """The first sign-up and first online purchase of each customer with a sign-up date."""
        return build_customer_outcomes(self.client_cards, self.first_purchases)

    def only_enrolled(self, customers: DataFrame) -> DataFrame:
        """Filter ``customers`` to IDs in the registry. Assumes at most a few rows per ID."""
        return customers.join(distinct_ids(self.registry), "push_id", "left_semi")
