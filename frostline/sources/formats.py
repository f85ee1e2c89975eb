"""Schemas of the JSON messages that Frostline consumes and publishes."""

from collections.abc import Mapping
from dataclasses import dataclass, replace


@dataclass(frozen=True)
class MessageFormat:
    """The fixed schema of one topic's JSON objects.

    Attributes:
        fields: JSON field names mapped to their Spark types, in serialization order.
        time_separator: The separator between date and time in the ``timestamp`` field.
        non_finite: Whether ``"NaN"`` and ``"Infinity"`` parse as numbers. Enabled for Frostline's own messages
            because Spark quotes non-finite doubles. In external messages, any quoted number is a type mismatch.
    """

    fields: Mapping[str, str]
    time_separator: str = " "
    non_finite: bool = False

    @property
    def columns(self) -> dict[str, str]:
        """The column name of each JSON field."""
        return {
            name: "event_time" if name == "timestamp" else name.lower()
            for name in self.fields
        }

    def only(self, *names: str) -> "MessageFormat":
        """Restrict the format to the named fields, if any are given. Skipping a field is cheaper than decoding it."""
        return (
            replace(self, fields={name: self.fields[name] for name in names})
            if names
            else self
        )

    def published_with(self, **fields: str) -> "MessageFormat":
        """Return the output format for publishing these messages with additional fields."""
        return MessageFormat(
            {**self.fields, **fields}, self.time_separator, non_finite=True
        )


# Incoming string fields that are expected to contain timestamps.
TIME_FIELDS = ("timestamp", "expected_delivery")

# Field names and types match those used by each topic's producers and consumers.
SENSOR_READING = MessageFormat(
    {
        "vehicle_id": "STRING",
        "temperature": "DOUBLE",
        "humidity": "DOUBLE",
        "radiation": "DOUBLE",
        "speed": "DOUBLE",
        "location": "MAP<STRING, DOUBLE>",
        "timestamp": "STRING",
    },
    time_separator="T",
)
HOSPITAL_ORDER = MessageFormat(
    {
        "hospital_id": "INT",
        "vaccine_id": "INT",
        "quantity": "INT",
        "timestamp": "STRING",
        "expected_delivery": "STRING",
    }
)
FACTORY_UPDATE = MessageFormat(
    {
        "factory_id": "INT",
        "vaccine_id_1": "INT",
        "quantity_id_1": "INT",
        "batch_id_1": "INT",
        "vaccine_id_2": "INT",
        "quantity_id_2": "INT",
        "batch_id_2": "INT",
        "timestamp": "STRING",
    }
)
FLAGGED_READING = SENSOR_READING.published_with(violation_flag="BOOLEAN")
CONFIRMED_ORDER = HOSPITAL_ORDER.published_with(
    estimated_delivery="STRING", delivery_anomaly="DOUBLE"
)
INVENTORY_UPDATE = MessageFormat(
    {
        "warehouse_id": "INT",
        "vaccine_id": "INT",
        "quantity": "BIGINT",
        "timestamp": "STRING",
    }
)
INVENTORY_PREDICTION = INVENTORY_UPDATE.published_with(
    Anomaly_Score="DOUBLE", Predicted_Demand="DOUBLE"
)

INCOMING_FORMATS = {
    "sensor_messages": SENSOR_READING,
    "order_messages": HOSPITAL_ORDER,
    "factory_messages": FACTORY_UPDATE,
}
PUBLISHED_FORMATS = {
    "flagged_sensor_data": FLAGGED_READING,
    "confirmed_orders": CONFIRMED_ORDER,
    "inventory_updates": INVENTORY_UPDATE,
    "inventory_predictions": INVENTORY_PREDICTION,
}
