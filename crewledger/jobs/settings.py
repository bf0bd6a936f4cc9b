"""Settings that must be consistent across periods, and so are persisted with the ledger rather than set per run."""

import logging
from dataclasses import replace

from pyspark.sql import functions as F

from crewledger.config import Rules
from crewledger.plans.ledger.causes import translate_cause
from crewledger.plans.ledger.periods import collect_period_names
from crewledger.sources.stores import PartitionedStore

logger = logging.getLogger(__name__)

BOOLEAN_SETTINGS = ("cause_labels", "label_manual_loads")
STORED_SETTINGS = (*BOOLEAN_SETTINGS, "calendar_name")

# Set during a conversion, while the ledger's causes may be a mix of labels and codes.
_CONVERSION_MARKER = "rewording"


class SettingsConflictError(ValueError):
    """Raised when a run's settings conflict with those the ledger was written with."""


def resolve_write_rules(ledger: PartitionedStore, rules: Rules) -> Rules:
    """Return the effective rules for writing to a ledger, persisting :data:`STORED_SETTINGS` on the first run.

    Later runs inherit any flag enabled on the ledger. Any other mismatch raises :class:`SettingsConflictError`.
    """
    stored_settings = ledger.properties()
    if stored_settings.get(_CONVERSION_MARKER):
        convert_causes(ledger, labels=stored_settings["cause_labels"])
    requested_settings = {name: getattr(rules, name) for name in STORED_SETTINGS}
    existing_settings = stored_settings or _infer_label_settings(ledger)
    resolved_settings = {
        name: existing_settings.get(name, value)
        for name, value in requested_settings.items()
    }
    for name, value in requested_settings.items():
        if value != resolved_settings[name] and (value or name not in BOOLEAN_SETTINGS):
            raise SettingsConflictError(
                f"The ledger at {ledger.path} has {name} = {resolved_settings[name]!r}, not {value!r}"
            )
    if not resolved_settings.items() <= stored_settings.items():
        ledger.set_properties(resolved_settings)
    return replace(rules, **resolved_settings)


def load_stored_rules(ledger: PartitionedStore, rules: Rules) -> Rules:
    """Return ``rules`` overridden by the settings the ledger was written with, without modifying the ledger."""
    existing_settings = ledger.properties() or _infer_label_settings(ledger)
    return replace(
        rules,
        **{
            name: existing_settings[name]
            for name in STORED_SETTINGS
            if name in existing_settings
        },
    )


def convert_causes(ledger: PartitionedStore, *, labels: bool) -> None:
    """Convert all causes to labels or codes and persist that choice. After a crash, the next run resumes this."""
    ledger.recover()
    ledger.set_properties({"cause_labels": labels, _CONVERSION_MARKER: True})
    converted_cause = translate_cause("cause", labels=labels)
    periods = collect_period_names(
        ledger.read()
        .filter(converted_cause != F.col("cause"))
        .select("period_name")
        .distinct()
    )
    logger.info("Rewording the causes of %d periods", len(periods))
    ledger.rewrite(ledger.read(periods).withColumn("cause", converted_cause), periods)
    ledger.set_properties({_CONVERSION_MARKER: False})


def _infer_label_settings(ledger: PartitionedStore) -> dict[str, bool]:
    """Infer ``cause_labels`` from the data of a ledger with no stored settings. Return ``{}`` if inconclusive."""
    is_label, is_code = (
        translate_cause("cause", labels=labels) != F.col("cause")
        for labels in (False, True)
    )
    sample_row = ledger.read().filter(is_label | is_code).select(is_label).first()
    return {"cause_labels": sample_row[0]} if sample_row else {}
