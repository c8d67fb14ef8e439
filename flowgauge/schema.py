"""Column names and schemas for flow records and job input tables."""

import re

# Feature names as they appear in CSV exports and JSON messages, in model input order.
FEATURE_HEADERS = (
    "Flow Duration",
    "Total Fwd Packet",
    "Total Bwd packets",
    "Total Length of Fwd Packet",
    "Total Length of Bwd Packet",
    "Fwd Packet Length Max",
    "Fwd Packet Length Min",
    "Fwd Packet Length Mean",
    "Fwd Packet Length Std",
    "Bwd Packet Length Max",
    "Bwd Packet Length Min",
    "Bwd Packet Length Mean",
    "Bwd Packet Length Std",
    "Flow Bytes/s",
    "Flow Packets/s",
    "Flow IAT Mean",
    "Flow IAT Std",
    "Flow IAT Max",
    "Flow IAT Min",
    "Fwd IAT Total",
    "Fwd IAT Mean",
    "Fwd IAT Std",
    "Fwd IAT Max",
    "Fwd IAT Min",
    "Bwd IAT Total",
    "Bwd IAT Mean",
    "Bwd IAT Std",
    "Bwd IAT Max",
    "Bwd IAT Min",
    "Fwd PSH Flags",
    "Bwd PSH Flags",
    "Fwd URG Flags",
    "Bwd URG Flags",
    "Fwd Header Length",
    "Bwd Header Length",
    "Fwd Packets/s",
    "Bwd Packets/s",
    "Packet Length Min",
    "Packet Length Max",
    "Packet Length Mean",
    "Packet Length Std",
    "Packet Length Variance",
    "FIN Flag Count",
    "SYN Flag Count",
    "RST Flag Count",
    "PSH Flag Count",
    "ACK Flag Count",
    "URG Flag Count",
    "CWE Flag Count",
    "ECE Flag Count",
    "Down/Up Ratio",
    "Average Packet Size",
    "Fwd Segment Size Avg",
    "Bwd Segment Size Avg",
    "Fwd Bytes/Bulk Avg",
    "Fwd Packet/Bulk Avg",
    "Fwd Bulk Rate Avg",
    "Bwd Bytes/Bulk Avg",
    "Bwd Packet/Bulk Avg",
    "Bwd Bulk Rate Avg",
    "Subflow Fwd Packets",
    "Subflow Fwd Bytes",
    "Subflow Bwd Packets",
    "Subflow Bwd Bytes",
    "FWD Init Win Bytes",
    "Bwd Init Win Bytes",
    "Fwd Act Data Pkts",
    "Fwd Seg Size Min",
    "Active Mean",
    "Active Std",
    "Active Max",
    "Active Min",
    "Idle Mean",
    "Idle Std",
    "Idle Max",
    "Idle Min",
)
HEADERS = ("Src IP", "Dst IP", "Timestamp", *FEATURE_HEADERS, "Label1", "Label2")


def column_name(header: str) -> str:
    """Convert an export header to a column name, e.g. ``Flow Bytes/s`` to ``flow_bytes_s``."""
    return "flow_time" if header == "Timestamp" else re.sub("[ /]", "_", header).lower()


FEATURES = tuple(map(column_name, FEATURE_HEADERS))
FLOW_COLUMNS = tuple(map(column_name, HEADERS))

# Values of label1 that mark a tunnelled flow, and the known values of label2.
TUNNEL_LABELS = ("VPN", "Tor")
TRAFFIC_TYPES = ("P2P", "Web", "Messaging", "Mail", "Voice", "Video", "Radio", "Backup")

TEXT_RECORD_SCHEMA = ", ".join(f"{name} STRING" for name in FLOW_COLUMNS)
FLOAT_FEATURES_SCHEMA = ", ".join(f"{name} FLOAT" for name in FEATURES)
FLOWS_SCHEMA = f"flow_id BIGINT, {TEXT_RECORD_SCHEMA}"
TYPED_FLOWS_SCHEMA = (
    f"flow_id BIGINT, src_ip STRING, dst_ip STRING, flow_time TIMESTAMP, {FLOAT_FEATURES_SCHEMA}, "
    "label1 STRING, label2 STRING, day DATE"
)
MESSAGES_SCHEMA = (
    "message_id BIGINT, shard_id BIGINT, shard_offset BIGINT, received_at TIMESTAMP, "
    "message_key STRING, payload STRING"
)
LINES_SCHEMA = "line_id BIGINT, file_name STRING, line_no BIGINT, line_text STRING"
REPORT_REQUESTS_SCHEMA = "request_id BIGINT, ip_address STRING, traffic_type STRING, start_date STRING, end_date STRING"
TRACKER_WRITES_SCHEMA = (
    "write_id BIGINT, written_at TIMESTAMP, ip_address STRING, "
    "max_packets FLOAT, min_packets FLOAT, avg_packets FLOAT, std_packets FLOAT"
)
POPULARITY_WRITES_SCHEMA = (
    "write_id BIGINT, written_at TIMESTAMP, address1 STRING, address2 STRING, address3 STRING, "
    "value1 INT, value2 INT, value3 INT"
)
MODELS_SCHEMA = (
    "model_id BIGINT, saved_at TIMESTAMP, intercept DOUBLE, weights ARRAY<DOUBLE>"
)
