"""Address lookups joined to connections; every response here is made up for the test."""

from slotlog.operators import enrich, events
from tests.lines import clean_of


def test_lookup_fields_for_dirty_responses(spark):
    responses = spark.createDataFrame(
        [
            ("192.0.2.1", '{"org":"Nova Data Centre","status":"success","isp":"Réseau Exemple SA","as":"AS1 X"}'),
            ("192.0.2.2", '{"status":"fail","message":"reserved range"}'),
            ("192.0.2.3", '{"status":"success","isp":"","org":'),
            ("192.0.2.4", None),
            ("192.0.2.5", '["not", "an", "object"]'),
            ("192.0.2.6", '{"status":"success","isp":"Acme","org":""}'),
        ],
        "ip_address string, response_json string",
    )
    lines = [f"10:00:0{i}:WU00:FS00:Connecting to 192.0.2.{i}:8080" for i in range(1, 8)]
    lines.append("10:00:09:WU00:FS00:Connecting to assign.example.org:8080")
    clean = clean_of(spark, {("c1", "log-20240301-100000.txt"): lines})
    connections = events.connection_events(events.work_unit_lines(clean))
    got = {
        r.ip_address: (r.status, r.isp, r.org, r.as_name)
        for r in enrich.connection_enrichment(connections, responses).collect()
    }
    assert got == {
        "192.0.2.1": ("success", "Réseau Exemple SA", "Nova Data Centre", "AS1 X"),
        "192.0.2.2": ("fail", None, None, None),
        "192.0.2.3": (None, None, None, None),
        "192.0.2.4": (None, None, None, None),
        "192.0.2.5": (None, None, None, None),
        "192.0.2.6": ("success", "Acme", "", None),
        "192.0.2.7": (None, None, None, None),
        None: (None, None, None, None),
    }
    tally = {(r.isp, r.org): r.n for r in enrich.server_provider_report(
        enrich.connection_enrichment(connections, responses)).collect()}
    assert tally[(None, None)] == 6 and tally[("Acme", "")] == 1


def test_only_one_valid_json_object_counts_as_a_response(spark):
    texts = ["{'isp':'A'}", '{"isp":"B"} trailing', '{"isp":"C"},{"isp":"D"}', '[{"isp":"E"}]', '{"isp":"F"', "", '{"isp":"G"}']
    table = spark.createDataFrame([(str(i), t) for i, t in enumerate(texts)], "ip_address string, response_json string")
    assert [r.isp for r in enrich.parse_responses(table).orderBy("ip_address").collect()] == [None] * 6 + ["G"]
