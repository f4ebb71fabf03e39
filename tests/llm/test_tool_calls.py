import json

from shopstar.llm.tool_calls import link_tool_calls

# Conversations and tools made up for this test.
TOOLS = [("search", "query", "string", True), ("search", "limit", "number", False), (None, "x", "string", True)]


def call(*calls):
    return json.dumps({"tool_calls": [{"id": i, "name": name, "arguments": arguments} for i, name, arguments in calls]})


def result(identifier, content):
    return json.dumps({"tool_call_id": identifier, "content": content})


def linked(spark, messages):
    tools = spark.createDataFrame(TOOLS, "tool string, parameter string, type string, required boolean")
    rows = link_tool_calls(spark.createDataFrame(messages, "conv_id long, turn int, role string, text string"), tools).collect()
    return {(row.conv_id, row.id): row for row in rows}


def test_calls_are_linked_and_checked(spark):
    found = linked(spark, [
        (1, 0, "user", "hello"), (1, 1, "assistant", call(("a", "search", {"query": "té", "limit": 3}), ("b", "search", {"limit": "x", "more": 1}))),
        (1, 2, "tool", result("b", None)), (1, 3, "tool", result("a", {"z": 1, "b": [1, "q\"uote"]})),
        (2, 0, "tool", result("a", "early")), (2, 1, "assistant", call(("a", "sing", {}))),
        (3, 0, "assistant", call(("c", "search", [1]))), (3, 1, "assistant", call(("c", "search", {"query": "q"}))),
        (4, 0, "tool", result("lost", 1)), (5, 0, "assistant", None), (5, 1, "assistant", ""), (5, 2, "assistant", "[1]"),
        (None, 0, "assistant", call(("n", "search", {"query": "q"}))), (6, 0, "assistant", call((None, "search", {}))),
    ])
    problems = {key: sorted(row.problems) for key, row in found.items()}
    assert problems == {
        (1, "a"): [], (1, "b"): ["missing query", "unknown more", "wrong type limit"],
        (2, "a"): ["result before call", "unknown tool"], (3, "c"): ["arguments are no object", "no result", "repeated id"],
        (4, "lost"): ["no call"]}
    assert found[1, "a"].json == '{"arguments":{"limit":3,"query":"té"},"content":{"b":[1,"q\\"uote"],"z":1},"id":"a","name":"search"}'
    assert json.loads(found[4, "lost"].json) == {"arguments": None, "content": 1, "id": "lost", "name": None}
    assert (found[1, "b"].turn, found[1, "b"].position, found[1, "b"].result_turn) == (1, 1, 2)


def test_no_messages(spark):
    assert linked(spark, []) == {}
