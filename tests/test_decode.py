"""Decoder edge vectors on small logs built here (addresses and hashes are made up for the test)."""

from pyspark.sql import functions as F

from tokenlake.operators import decode as D
from tokenlake.operators.logs import contract_match, flatten_blocks
from tokenlake.sources.config import EventSpec, Param, snake_case
from tokenlake.sources.tables import CHAIN_BLOCKS

TRANSFER = EventSpec(
    "Transfer",
    "0xddf252ad1be2c89b69c2b068fc378daa952ba7f163c4a11628f55a4df523b3ef",
    "Transfer(address,address,uint256)",
    (Param("from", "address", True), Param("to", "address", True), Param("value", "uint256", False)),
)
ROOT = EventSpec("MerkleRootChanged", "0x" + "1b" * 32, "MerkleRootChanged(bytes32)", (Param("_merkleRoot", "bytes32", False),))
SPECS = [TRANSFER, ROOT]


def word(n: int) -> str:
    return format(n, "064x")


def topic(n: int) -> str:
    return "0x" + word(n)


def logs(spark, rows):
    return spark.createDataFrame(rows, "id int, address string, topic0 string, topics array<string>, data string")


def routed(spark, rows):
    df = logs(spark, rows).transform(D.with_routing(SPECS))
    return {r.id: (r.event_name, r.reason) for r in df.collect()}


def test_reasons_first_match_wins(spark):
    t = TRANSFER.topic0
    rows = [
        (1, "a", t, [t, topic(1), topic(2)], "0x" + word(5)),
        (2, "a", t, [t, topic(1), topic(2), topic(3)], "0x" + word(5)),
        (3, "a", t, [t, topic(1), topic(2)], "0x" + word(5)[:-1] + "g"),
        (4, "a", t, [t, topic(1), topic(2)], "0x" + word(5) + "\n"),
        (5, "a", t, [t, topic(1), topic(2)], "0x"),
        (6, "a", t, [t, topic(1), topic(2)], "0x" + word(5) + word(6)),
        (7, "a", "0x" + "e" * 64, ["0x" + "e" * 64], "0x"),
        (8, "a", None, [], "0x"),
        (9, "a", t, [t, topic(1), "0x" + "Z" * 64], "0x" + word(5)),
        (10, "a", t, [t, topic(1), topic(2)], "0X" + word(5)),
        (11, "a", t, [t, topic(1), topic(2)], "0x" + word(5).upper()),
    ]
    got = routed(spark, rows)
    assert got[1] == ("Transfer", None)
    assert got[2] == ("Transfer", "topic_count")
    assert got[3] == ("Transfer", "bad_hex")
    assert got[4] == ("Transfer", "bad_hex")
    assert got[5] == ("Transfer", "short_data")
    assert got[6] == ("Transfer", None)
    assert got[7] == (None, None)
    assert got[8] == (None, None)
    assert got[9] == ("Transfer", "bad_hex")
    assert got[10] == ("Transfer", "bad_hex")
    assert got[11] == ("Transfer", None)


def test_params_decode(spark):
    t = TRANSFER.topic0
    owner = int("ABCDEF" + "0" * 34, 16)
    rows = [(1, "a", t, [t, topic(owner), topic(0)], "0x" + word(2**256 - 1) + word(7))]
    df = logs(spark, rows).transform(D.with_params(TRANSFER)).collect()[0]
    assert df["from"] == "0xabcdef" + "0" * 34
    assert df["to"] == "0x" + "0" * 40
    assert df["value"] == str(2**256 - 1)
    r = logs(spark, [(2, "a", ROOT.topic0, [ROOT.topic0], "0x" + "AB" * 32)]).transform(D.with_params(ROOT)).collect()[0]
    assert r["merkle_root"] == "0x" + "ab" * 32


def test_args_map_uses_snake_names(spark):
    rows = [(1, "a", ROOT.topic0, [ROOT.topic0], "0x" + "cd" * 32)]
    df = logs(spark, rows).transform(D.with_routing(SPECS)).transform(D.with_args(SPECS))
    assert df.collect()[0].args == {"merkle_root": "0x" + "cd" * 32}


def test_contract_match_ignores_case(spark):
    df = spark.createDataFrame([("0xAbC",), ("0xabc",), ("0xabd",)], "address string")
    assert df.where(contract_match(F.col("address"), ["0xABC"])).count() == 2
    assert df.where(contract_match(F.col("address"), [])).count() == 3


def test_snake_case_names():
    cases = {
        "blockNumber": "block_number",
        "DelegateVotesChanged": "delegate_votes_changed",
        "_merkleRoot": "merkle_root",
        "tokenID": "token_i_d",
        "ERC20": "e_r_c20",
        "_Foo": "_foo",
    }
    for name, snake in cases.items():
        assert snake_case(name) == snake


def test_reserved_parameter_names_get_prefix():
    spec = EventSpec("Odd", "0x" + "00" * 32, "Odd(uint256,uint256)", (Param("timestamp", "uint256"), Param("sign", "uint256")))
    assert spec.column_names() == ["arg_timestamp", "arg_sign"]


def test_flatten_blocks_null_and_empty_logs(spark):
    rows = [
        ((1, "0x01", 10), None, None, None),
        ((2, "0x02", 20), [], None, None),
        ((3, "0x03", 30), [("0xA", ["0x" + "1" * 64], "0x", "0xt", 0, 0), ("0xB", [], "0x", "0xt", 1, 0)], None, None),
    ]
    flat = flatten_blocks(spark.createDataFrame(rows, CHAIN_BLOCKS)).collect()
    assert [(r.block_number, r.log_index, r.topic0) for r in flat] == [(3, 0, "0x" + "1" * 64), (3, 1, None)]
