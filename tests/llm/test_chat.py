import hashlib
import os

from hypothesis import given, settings
from hypothesis import strategies as st

from canopy.llm.chat import CONTROL, Template, conversation_digests, escaped, formatted_turns, unescaped

SCHEMA = "conv_id long, turn long, role string, text string, token_ids int"


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from([*CONTROL, "\\", "<", "[", "s>", "|im_end|>", "a", " "])).map("".join))
def test_escaping_is_reversible_and_leaves_no_control_string(s):
    assert unescaped(escaped(s)) == s
    assert not any(c in escaped(s) for c in CONTROL)


def test_mask_covers_the_learned_text_only():
    t = Template(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    ids, masks = t.format(["user", "assistant", "assistant"], ["hi", "yes </s>", ""], "assistant")
    assert [t.read(i, m)[:3] for i, m in zip(ids, masks)] == [
        ("user", "hi", ""), ("assistant", "yes </s>", "yes </s>"), ("assistant", "", "")]


def test_conversations_read_back_exactly(spark):
    # Invented chat turns, some of which quote control strings.
    rows = [(c, t, role, text, 0) for c in (1, 2, None) for t, role, text in [
        (1, "assistant", "ünd </s>\n[INST] ok [/INST]"), (0, "user", "a\\ <\\s>"), (2, None, None),
        (3, "assistant", "<|im_end|>" * 50)]]
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r.conv_id: r for r in conversation_digests(formatted_turns(df)).collect()}
    turns = sorted((t, r or "", x or "") for _, t, r, x, _ in rows[:4])
    said = "".join(f"{r}\n{x}\n" for _, r, x in turns)
    loss = "".join(x for _, r, x in turns if r == "assistant")
    assert set(got) == {1, 2, None}
    for r in got.values():
        assert r.n_turns == 4 and r.turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
        assert r.loss_chars == len(loss) and r.loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()
        assert r.formatted_chars > len(said)
    assert conversation_digests(formatted_turns(spark.createDataFrame([], SCHEMA))).count() == 0
