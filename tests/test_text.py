from pyspark.sql import functions as F

from tertulia.functions.text import delimited_hashtags, folded_hashtags

# Tokenizer cases made up for the test: text, folded tokens, delimited tokens.
CASES = [
    ("#Vote #vote", ["#VOTE", "#VOTE"], ["#Vote", "#vote"]),
    ("#Vote, @x: hi", ["#VOTE,"], ["#Vote"]),
    ("#a#b x#c", ["#A#B"], ["#a", "#b", "#c"]),
    ("#España\nya", ["#ESPAÑA"], ["#España\nya"]),
    ("# #Vote!", ["#", "#VOTE!"], ["#", "#Vote!"]),
    ("#Vota26M,", ["#VOTA26M,"], ["#Vota26M"]),
    ("x #nbsp　#ideo\t#tab", ["#NBSP", "#IDEO", "#TAB"], ["#nbsp　", "#ideo\t", "#tab"]),
    ("  #lead  #double  ", ["#LEAD", "#DOUBLE"], ["#lead", "#double"]),
    ("", [], []),
    (None, [], []),
]


def test_tokenizers(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in CASES], "text string")
    got = df.select(folded_hashtags(F.col("text")).alias("f"), delimited_hashtags(F.col("text")).alias("d")).collect()
    for (text, folded, delimited), row in zip(CASES, got):
        assert row["f"] == folded, text
        assert row["d"] == delimited, text


def test_folding_ignores_input_case(spark):
    df = spark.createDataFrame([("#Vote #VOTE #vOtE",)], "text string")
    assert df.select(folded_hashtags(F.col("text"))).first()[0] == ["#VOTE"] * 3


# Characters the random texts are drawn from: letters, accented letters, tag and
# mention signs, punctuation, emoji, and every whitespace kind the tokenizer splits on.
ALPHABET = (
    "abcXYZ019ñÑçéÉüß#@,:!.?-_'\"\U0001F5F3"
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007"
    "\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)


def _folded_by_python(text):
    return [t.upper() for t in (text or "").split() if t.startswith("#")]


def _delimited_by_python(text):
    spaced = (text or "").replace("#", " #")
    for ch in "@,:":
        spaced = spaced.replace(ch, " ")
    return [t for t in spaced.split(" ") if "#" in t]


def test_tokenizers_match_their_plain_definitions(spark):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    texts = []

    @settings(max_examples=300, suppress_health_check=[HealthCheck.function_scoped_fixture], deadline=None)
    @given(st.text(alphabet=ALPHABET, max_size=40))
    def collect(text):
        texts.append(text)

    collect()
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    rows = df.select("text", folded_hashtags(F.col("text")).alias("f"), delimited_hashtags(F.col("text")).alias("d")).collect()
    for row in rows:
        assert row["f"] == _folded_by_python(row["text"]), repr(row["text"])
        assert row["d"] == _delimited_by_python(row["text"]), repr(row["text"])
