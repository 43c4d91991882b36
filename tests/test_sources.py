"""Source options: the broker cannot be reached here, so only the option
mapping of the topic source is checked."""

from cubeflow.sources.feed import kafka_options


def test_kafka_options_subscribe_from_earliest():
    opts = kafka_options("broker:9092", "trips-live,trips-resend")
    assert opts["subscribe"] == "trips-live,trips-resend"
    assert opts["startingOffsets"] == "earliest"
    assert opts["kafka.bootstrap.servers"] == "broker:9092"
    assert "maxOffsetsPerTrigger" not in opts
    assert kafka_options("b:1", "t", 1000)["maxOffsetsPerTrigger"] == "1000"
