"""Service settings, validated before startup."""

import re
import tomllib
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, fields, replace
from pathlib import Path
from typing import Any, Self

from tallyrail.flows import FLOWS, PAYMENTS, SALES, Flow

TOPIC_SETTINGS = (
    "payment_topic",
    "rails_foo_topic",
    "rails_bar_topic",
    "sales_topic",
    "db_store_topic",
    "es_store_topic",
)
REQUIRED_SETTINGS = ("service_id", *TOPIC_SETTINGS)
_BOOLEAN_SETTINGS = (
    "payments_enabled",
    "sales_enabled",
    "stop_on_invalid",
    "count_stages",
)
_RATE_SETTINGS = ("usd_to_gbp_rate", "card_fee_rate")

# Names must be valid as both topic and file names, and must not be treated as hidden by Spark.
_NAME_PATTERN = re.compile(r"[A-Za-z0-9][A-Za-z0-9._-]*")


class SettingsError(ValueError):
    """Raised when settings are missing, invalid or conflicting."""


@dataclass(frozen=True)
class ServiceSettings:
    """The service ID under which progress is saved, the six topic names and the flow options."""

    service_id: str
    payment_topic: str
    rails_foo_topic: str
    rails_bar_topic: str
    sales_topic: str
    db_store_topic: str
    es_store_topic: str
    payments_enabled: bool = True
    sales_enabled: bool = True
    stop_on_invalid: bool = False
    count_stages: bool = False
    usd_to_gbp_rate: float = PAYMENTS.rate
    card_fee_rate: float = SALES.rate
    extra_rails: Mapping[str, str] = field(default_factory=dict)
    broker_options: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        self._require(REQUIRED_SETTINGS, _is_valid_name, "missing or not a valid name")
        self._require(
            _BOOLEAN_SETTINGS,
            lambda value: isinstance(value, bool),
            "not true or false",
        )
        self._require(_RATE_SETTINGS, _is_valid_rate, "not a number from 0 up")
        self._require(
            ["extra_rails"],
            _are_valid_new_routes,
            "not a table of new rails and their topics",
        )
        topics = [
            *(getattr(self, key) for key in TOPIC_SETTINGS),
            *self.extra_rails.values(),
            *(
                name
                for flow in FLOWS
                for name in (flow.quarantine_topic, flow.dropped_topic)
            ),
        ]
        if duplicates := sorted({name for name in topics if topics.count(name) > 1}):
            raise SettingsError(f"topic name used twice: {', '.join(duplicates)}")
        if not (self.payments_enabled or self.sales_enabled):
            raise SettingsError("both flows are switched off")

    @classmethod
    def from_mapping(cls, values: Mapping[str, Any]) -> Self:
        if unknown_keys := sorted(
            set(values) - {setting.name for setting in fields(cls)}
        ):
            raise SettingsError(f"unknown setting: {', '.join(unknown_keys)}")
        return cls(**{**dict.fromkeys(REQUIRED_SETTINGS), **values})

    @classmethod
    def from_file(cls, path: str) -> Self:
        """Load settings from a TOML file."""
        try:
            return cls.from_mapping(
                tomllib.loads(Path(path).read_text(encoding="utf-8"))
            )
        except (OSError, tomllib.TOMLDecodeError) as error:
            raise SettingsError(f"cannot read {path}: {error}") from error

    @classmethod
    def with_default_topics(cls, service_id: str) -> Self:
        topics = [
            name for flow in FLOWS for name in (flow.inbound_topic, *flow.output_topics)
        ]
        return cls(service_id, *topics)

    def without(self, *flow_names: str) -> Self:
        """Return a copy of the settings with the given flows disabled."""
        return replace(self, **{f"{name}_enabled": False for name in flow_names})

    def flow(self, name: str) -> Flow:
        """Return the named flow, or raise ``SettingsError`` if it is not enabled."""
        for flow in self.flows():
            if flow.name == name:
                return flow
        raise SettingsError(f"the {name} flow is switched off")

    def flows(self) -> list[Flow]:
        """Return the enabled flows with the configured topic names and rates applied."""
        payments = replace(
            PAYMENTS,
            inbound_topic=self.payment_topic,
            routes={
                "BANK_RAILS_FOO": self.rails_foo_topic,
                "BANK_RAILS_BAR": self.rails_bar_topic,
                **self.extra_rails,
            },
            rate=self.usd_to_gbp_rate,
        )
        sales = replace(
            SALES,
            inbound_topic=self.sales_topic,
            routes={"DB": self.db_store_topic, "ES": self.es_store_topic},
            rate=self.card_fee_rate,
        )
        flow_flags = [(payments, self.payments_enabled), (sales, self.sales_enabled)]
        return [flow for flow, enabled in flow_flags if enabled]

    def _require(
        self, keys: Sequence[str], is_valid: Callable[[Any], bool], message: str
    ) -> None:
        if invalid_keys := [key for key in keys if not is_valid(getattr(self, key))]:
            raise SettingsError(f"{message}: {', '.join(invalid_keys)}")


def _is_valid_name(value: Any) -> bool:
    return isinstance(value, str) and _NAME_PATTERN.fullmatch(value) is not None


def _is_valid_rate(value: Any) -> bool:
    return type(value) in (int, float) and 0 <= value < float("inf")


def _are_valid_new_routes(value: Any) -> bool:
    return isinstance(value, Mapping) and all(
        rails not in PAYMENTS.routes and _is_valid_name(topic)
        for rails, topic in value.items()
    )
