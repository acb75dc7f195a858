"""Call-argument decoding on transactions built here (addresses, hashes and inputs are made up for the test)."""

import datetime as dt

from tokenlake.plans.transactions import decode_calls
from tokenlake.sources import tables

CONTRACT = "0x" + "ab" * 20


def w(n: int) -> str:
    return format(n, "064x")


def write_tables(spark, root):
    specs = [
        ("0xa9059cbb", "transfer", "transfer(address,uint256)", [("recipient", "address"), ("amount", "uint256")]),
        ("0x76122903", "claimTokens", "claimTokens(uint256,address,bytes32[])",
         [("amount", "uint256"), ("delegate", "address"), ("merkleProof", "bytes32[]")]),
    ]
    spark.createDataFrame(specs, tables.FUNCTION_SPECS).write.parquet(tables.table_path(root, "function_specs"))
    spark.createDataFrame(
        [("token_events", "ethereum-mainnet", CONTRACT.upper().replace("0X", "0x"), 0, "tok")], tables.WATCHED_CONTRACTS
    ).write.parquet(tables.table_path(root, "watched_contracts"))
    t = dt.datetime(2024, 1, 1)
    proof = "0x76122903" + w(5) + w(0xCAFE) + w(96) + w(2) + "11" * 32 + "22" * 32
    empty = "0x76122903" + w(7) + w(0xBEEF) + w(96) + w(0)
    bad_offset = "0x76122903" + w(7) + w(0xBEEF) + w(95) + w(0)
    short = "0xa9059cbb" + w(0x1234)
    txs = [
        (1, "0xb1", 0, "0x01", "0xAAAA", CONTRACT, "0xa9059cbb", "0xa9059cbb" + w(0x1234) + w(2**256 - 1), t),
        (1, "0xb1", 1, "0x02", "0xbbbb", CONTRACT, "0x76122903", proof, t),
        (1, "0xb1", 2, "0x03", "0xcccc", CONTRACT, "0x76122903", empty, t),
        (1, "0xb1", 3, "0x04", "0xdddd", CONTRACT, "0x76122903", bad_offset, t),
        (1, "0xb1", 4, "0x05", "0xeeee", CONTRACT, "0xa9059cbb", short, t),
        (1, "0xb1", 5, "0x06", "0xffff", "0x" + "cd" * 20, "0xa9059cbb", "0xa9059cbb" + w(1) + w(1), t),
        (1, "0xb1", 0, "0x01", "0xAAAA", CONTRACT, "0xa9059cbb", "0xa9059cbb" + w(0x1234) + w(2**256 - 1), t),
    ]
    spark.createDataFrame(txs, tables.CHAIN_TXS).write.parquet(tables.table_path(root, "chain_txs"))


def test_decode_calls(spark, scratch_dir):
    write_tables(spark, scratch_dir)
    got = {r.transaction_hash: r for r in decode_calls(spark, scratch_dir).collect()}
    assert set(got) == {"0x01", "0x02", "0x03"}
    assert got["0x01"].sender == "0xaaaa"
    assert got["0x01"].args == {"recipient": "0x" + w(0x1234)[-40:], "amount": str(2**256 - 1)}
    assert got["0x02"].args == {
        "amount": "5",
        "delegate": "0x" + w(0xCAFE)[-40:],
        "merkleProof": "0x" + "11" * 32 + ",0x" + "22" * 32,
    }
    assert got["0x03"].args["merkleProof"] == ""
