import pytest

from quarry.functions.porter import stem

# Word and stem pairs worked through in the 1980 paper.
PAPER_EXAMPLES = {
    "caresses": "caress", "ponies": "poni", "ties": "ti", "caress": "caress", "cats": "cat",
    "feed": "feed", "agreed": "agre", "plastered": "plaster", "bled": "bled", "motoring": "motor",
    "sing": "sing", "conflated": "conflat", "troubled": "troubl", "sized": "size", "hopping": "hop",
    "tanned": "tan", "falling": "fall", "hissing": "hiss", "fizzed": "fizz", "failing": "fail",
    "filing": "file", "happy": "happi", "sky": "sky", "relational": "relat", "conditional": "condit",
    "rational": "ration", "digitizer": "digit", "operator": "oper", "feudalism": "feudal",
    "decisiveness": "decis", "hopefulness": "hope", "callousness": "callous", "formaliti": "formal",
    "sensitiviti": "sensit", "sensibiliti": "sensibl", "triplicate": "triplic", "formative": "form",
    "formalize": "formal", "electriciti": "electr", "electrical": "electr", "hopeful": "hope",
    "goodness": "good", "revival": "reviv", "allowance": "allow", "inference": "infer",
    "airliner": "airlin", "adjustable": "adjust", "defensible": "defens", "irritant": "irrit",
    "replacement": "replac", "adjustment": "adjust", "dependent": "depend", "adoption": "adopt",
    "communism": "commun", "activate": "activ", "homologous": "homolog", "effective": "effect",
    "bowdlerize": "bowdler", "probate": "probat", "rate": "rate", "cease": "ceas",
    "controll": "control", "roll": "roll",
}


@pytest.mark.parametrize("word,expected", sorted(PAPER_EXAMPLES.items()))
def test_paper_examples(word, expected):
    assert stem(word) == expected


def test_only_lower_case_ascii_words_are_stemmed():
    assert stem("Running") == "Running"
    assert stem("12mg") == "12mg"
    assert stem("cafés") == "cafés"
    assert stem("running") == "run"


def test_stem_tokens_in_spark(spark):
    from quarry.functions.porter import stem_tokens

    df = spark.createDataFrame([(["ponies", "The", "hopping"],), ([],)], "t array<string>")
    rows = [r[0] for r in df.select(stem_tokens("t")).collect()]
    assert rows == [["poni", "The", "hop"], []]
