"""A synthetic dataset in which labels and traffic types can be learned from the features.

It also contains invalid values and timestamps, unknown labels, duplicate flows, a duplicated
feature and many constant features.
"""

import random
from pathlib import Path

from flowgauge.schema import (
    FEATURES,
    FLOWS_SCHEMA,
    MESSAGES_SCHEMA,
    MODELS_SCHEMA,
    TRAFFIC_TYPES,
)
from tests.awkward_data import SECONDS_PER_DAY, EDGE_CASE_NUMBERS, EDGE_CASE_PAYLOADS
from tests.builders import (
    BASE_EPOCH,
    timestamp_at,
    make_flow,
    make_flow_rows,
    payload,
    write_empty_tables,
    write_table,
)


def _generate_flow(rng: random.Random) -> dict:
    type_index = rng.randrange(len(TRAFFIC_TYPES))
    is_tunnel = rng.random() < 0.25

    def generate_feature(index: int) -> str:
        # The first six features predict the tunnel label; the rest each encode one bit of the
        # traffic type index.
        signal = 0.6 * is_tunnel if index < 6 else 1.2 * (type_index >> index % 3 & 1)
        return f"{rng.lognormvariate(index / 2 + signal, 0.5):.3f}"

    features = {
        name: generate_feature(index) for index, name in enumerate(FEATURES[:18])
    }
    features["subflow_fwd_packets"] = features["total_fwd_packet"]
    features["idle_mean"] = "0.1"
    if rng.random() < 0.05:
        features["flow_bytes_s"] = rng.choice(EDGE_CASE_NUMBERS)
    is_invalid = rng.random() < 0.03
    return make_flow(
        flow_time=(
            rng.choice([None, "-1"])
            if is_invalid
            else str(BASE_EPOCH + rng.randrange(5 * SECONDS_PER_DAY))
        ),
        label1=rng.choice(
            ["VPN", "Tor"] if is_tunnel else ["Direct", "Non-Tor", "vpn", None]
        ),
        label2=rng.choice([None, "p2p"]) if is_invalid else TRAFFIC_TYPES[type_index],
        **features,
    )


def write_learnable_tables(data_dir: Path) -> None:
    """Write flows, messages and a model that always predicts negative; other tables are empty."""
    write_empty_tables(data_dir)
    rng = random.Random(11)
    flows = [_generate_flow(rng) for _ in range(3_300)]
    write_table(
        data_dir / "flows.parquet", FLOWS_SCHEMA, make_flow_rows(flows + flows[:60])
    )

    payloads = [
        *EDGE_CASE_PAYLOADS,
        *(payload(_generate_flow(rng)) for _ in range(600)),
    ]
    messages = [
        (i, 0, i, timestamp_at(i), None, text) for i, text in enumerate(payloads)
    ]
    write_table(
        data_dir / "flow_messages.parquet",
        MESSAGES_SCHEMA,
        messages + messages[100:120],
    )

    always_negative_model = (1, timestamp_at(0), -1.0, [0.0] * len(FEATURES))
    write_table(
        data_dir / "saved_models.parquet", MODELS_SCHEMA, [always_negative_model]
    )
