"""Business rules for the payment and sales flows.

Both flows follow the same steps: filter to events with a supported destination, split them into a
plain and an adjusted branch, update the amount on the adjusted branch, then route each event to
its destination topic and add its amount to a total. A ``Flow`` defines the flow-specific names and
column expressions; the operators apply the transformations.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from typing import ClassVar, NamedTuple, Self

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, upper, when

from tallyrail.functions.money import apply_rate

# Routed events are delivered, dropped events are out of scope, invalid events failed validation.
ROUTED = "routed"
DROPPED = "dropped"
INVALID = "invalid"


class Rule(NamedTuple):
    """A rejection rule: its reason code, resulting verdict and match condition."""

    reason: str
    verdict: str
    applies: Column


@dataclass(frozen=True)
class Flow(ABC):
    """Configuration for a single flow.

    ``routes`` maps each supported value of ``route_column`` to its output topic, and ``rate`` is
    the exchange or fee rate applied on the adjusted branch.
    """

    inbound_topic: str
    routes: Mapping[str, str] = field(hash=False)
    rate: float

    name: ClassVar[str]
    events_table: ClassVar[str]
    messages_table: ClassVar[str]
    requests_table: ClassVar[str]

    # Maps event columns to JSON field names, in serialization order.
    fields: ClassVar[Mapping[str, str]]
    id_column: ClassVar[str]
    amount_column: ClassVar[str]
    route_column: ClassVar[str]
    group_column: ClassVar[str]

    plain_branch: ClassVar[str]
    adjusted_branch: ClassVar[str]

    # The store that sums amounts by ``group_column``, and its key and value columns.
    store: ClassVar[str]
    store_key: ClassVar[str]
    store_value: ClassVar[str]
    has_many_keys: ClassVar[bool]

    @abstractmethod
    def branch_code(self) -> Column:
        """Return the expression matched against ``plain_branch`` and ``adjusted_branch``."""

    @abstractmethod
    def rules(self) -> list[Rule]:
        """Return the rejection rules in priority order. Only the first match applies."""

    @abstractmethod
    def adjustments(self) -> dict[str, Column]:
        """Return the output expression for each column that the flow modifies."""

    @property
    def output_topics(self) -> list[str]:
        return list(dict.fromkeys(self.routes.values()))

    @property
    def quarantine_topic(self) -> str:
        return f"{self.name}-quarantine"

    @property
    def dropped_topic(self) -> str:
        return f"{self.name}-dropped"

    def with_route(self, destination: str, topic: str) -> Self:
        """Return a copy of the flow that also routes ``destination`` to ``topic``."""
        return replace(self, routes={**self.routes, destination: topic})

    def is_supported(self) -> Column:
        return col(self.route_column).isin(*self.routes)

    def has_branch(self) -> Column:
        return self.branch_code().isin(self.plain_branch, self.adjusted_branch)

    def is_adjusted(self) -> Column:
        return self.branch_code() == self.adjusted_branch

    def cannot_adjust(self) -> Column:
        """Check for a null amount on the adjusted branch. The plain branch allows null amounts."""
        return self.is_adjusted() & col(self.amount_column).isNull()


class PaymentFlow(Flow):
    """Converts USD payments to GBP and sums outgoing amounts into a balance per sender."""

    name = "payments"
    events_table = "payment_events"
    messages_table = "payment_messages"
    requests_table = "balance_requests"

    fields = {
        "payment_id": "paymentId",
        "amount": "amount",
        "currency": "currency",
        "to_account": "toAccount",
        "from_account": "fromAccount",
        "rails": "rails",
    }
    id_column = "payment_id"
    amount_column = "amount"
    route_column = "rails"
    group_column = "from_account"

    plain_branch = "GBP"
    adjusted_branch = "USD"

    store = "balance"
    store_key = "account_id"
    store_value = "balance"
    has_many_keys = True

    def branch_code(self) -> Column:
        return col("currency")

    def rules(self) -> list[Rule]:
        return [
            Rule("null_rails", INVALID, col("rails").isNull()),
            Rule("unsupported_rails", DROPPED, ~self.is_supported()),
            Rule("null_currency", INVALID, col("currency").isNull()),
            Rule("unsupported_currency", DROPPED, ~self.has_branch()),
            Rule("null_amount", INVALID, self.cannot_adjust()),
        ]

    def gbp_amount(self) -> Column:
        amount = col("amount")
        return when(self.is_adjusted(), apply_rate(amount, self.rate)).otherwise(amount)

    def adjustments(self) -> dict[str, Column]:
        return {"amount": self.gbp_amount(), "currency": lit(self.plain_branch)}


class SalesFlow(Flow):
    """Deducts a fee from card sales and sums amounts by sales type.

    Classification by sales type is case-insensitive, but aggregation is case-sensitive.
    """

    name = "sales"
    events_table = "sale_events"
    messages_table = "sale_messages"
    requests_table = "total_requests"

    fields = {
        "event_id": "eventId",
        "sales_type": "salesType",
        "sales_amount": "salesAmount",
        "data_store": "dataStore",
    }
    id_column = "event_id"
    amount_column = "sales_amount"
    route_column = "data_store"
    group_column = "sales_type"

    plain_branch = "CASH"
    adjusted_branch = "CARD"

    store = "totalAmount"
    store_key = "sales_type"
    store_value = "total"
    has_many_keys = False

    def branch_code(self) -> Column:
        return upper("sales_type")

    def rules(self) -> list[Rule]:
        return [
            Rule(
                "unsupported_store",
                DROPPED,
                col("data_store").isNull() | ~self.is_supported(),
            ),
            Rule("null_type", INVALID, col("sales_type").isNull()),
            Rule("unsupported_type", DROPPED, ~self.has_branch()),
            Rule("null_amount", INVALID, self.cannot_adjust()),
        ]

    def fee(self) -> Column:
        return when(
            self.is_adjusted(), apply_rate(col("sales_amount"), self.rate)
        ).otherwise(0)

    def net_amount(self) -> Column:
        return col("sales_amount") - self.fee()

    def adjustments(self) -> dict[str, Column]:
        return {"sales_amount": self.net_amount()}


# The default topic names, the USD to GBP rate and the card fee rate.
PAYMENTS = PaymentFlow(
    inbound_topic="payment-topic",
    routes={"BANK_RAILS_FOO": "rails-foo-topic", "BANK_RAILS_BAR": "rails-bar-topic"},
    rate=0.8,
)
SALES = SalesFlow(
    inbound_topic="sales-topic",
    routes={"DB": "db-store-topic", "ES": "es-store-topic"},
    rate=0.0025,
)

FLOWS = (PAYMENTS, SALES)
