"""Readers for the Parquet tables: captured topics, message archives, shipments, routes and model weights."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from frostline.session import get_micro_batch_bytes
from frostline.sources.codec import decode_json, with_event_timestamp
from frostline.sources.formats import (
    FACTORY_UPDATE,
    HOSPITAL_ORDER,
    INCOMING_FORMATS,
    SENSOR_READING,
)

MESSAGE_SCHEMA = (
    "message_id BIGINT, message_key STRING, payload STRING, received_at TIMESTAMP_NTZ"
)

SCHEMAS = {
    **dict.fromkeys(INCOMING_FORMATS, MESSAGE_SCHEMA),
    "vehicle_readings": """
        message_id BIGINT, vehicle_id STRING, temperature DOUBLE, humidity DOUBLE, radiation DOUBLE,
        speed DOUBLE, latitude DOUBLE, longitude DOUBLE, event_time STRING, received_at TIMESTAMP_NTZ""",
    "hospital_orders": """
        message_id BIGINT, hospital_id BIGINT, vaccine_id BIGINT, quantity INT, event_time STRING,
        expected_delivery STRING, received_at TIMESTAMP_NTZ""",
    "factory_updates": """
        message_id BIGINT, factory_id BIGINT, vaccine_id_1 BIGINT, quantity_id_1 INT, batch_id_1 BIGINT,
        vaccine_id_2 BIGINT, quantity_id_2 INT, batch_id_2 BIGINT, event_time STRING, received_at TIMESTAMP_NTZ""",
    "shipments": """
        shipment_id BIGINT, order_message_id BIGINT, vehicle_id STRING, loaded_at TIMESTAMP_NTZ,
        delivered_at TIMESTAMP_NTZ""",
    "routes": "warehouse_id BIGINT, hospital_id BIGINT, travel_hours INT",
    "model_weights": "model_name STRING, tensor STRING, row_no INT, col_no INT, weight DOUBLE",
}


@dataclass(frozen=True)
class Tables:
    """Reads ``<folder>/<name>.parquet``, a file or a directory, with its fixed schema."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def read_stream(self, name: str) -> DataFrame:
        """Read a table's existing and newly arriving files as a stream. Row order is not guaranteed."""
        options = {
            "recursiveFileLookup": True,
            "maxBytesPerTrigger": get_micro_batch_bytes(self.spark),
        }
        return (
            self.spark.readStream.schema(SCHEMAS[name])
            .options(**options)
            .parquet(self.path(name))
        )

    def decoded(self, topic: str, *fields: str) -> DataFrame:
        """Decode an incoming topic into typed columns, optionally restricted to ``fields``."""
        return decode_json(self.read(topic), INCOMING_FORMATS[topic].only(*fields))

    def readings(self) -> DataFrame:
        """Read archived vehicle readings and add the event timestamp ``ts``."""
        return with_event_timestamp(self.read("vehicle_readings"), SENSOR_READING)

    def orders(self) -> DataFrame:
        """Read archived hospital orders and add the event timestamp ``ts``."""
        return with_event_timestamp(self.read("hospital_orders"), HOSPITAL_ORDER)

    def factory_updates(self) -> DataFrame:
        """Read archived factory updates and add the event timestamp ``ts``."""
        return with_event_timestamp(self.read("factory_updates"), FACTORY_UPDATE)

    def routes(self) -> DataFrame:
        return self.read("routes")

    def model_weights(self) -> DataFrame:
        return self.read("model_weights")
