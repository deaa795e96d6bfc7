"""Test the Porter and Porter2 stemmers against the examples in their published specifications."""

import pytest
from pyspark.sql.functions import col

from reeltone.frames import small_frame
from reeltone.functions import porter, porter2
from reeltone.functions.stemming import porter_stems

PORTER_CASES = """
    caresses:caress ponies:poni ties:ti caress:caress cats:cat feed:feed agreed:agre plastered:plaster bled:bled
    motoring:motor sing:sing conflated:conflat troubled:troubl sized:size hopping:hop tanned:tan falling:fall
    hissing:hiss fizzed:fizz failing:fail filing:file happy:happi sky:sky relational:relat conditional:condit
    rational:ration valenci:valenc hesitanci:hesit digitizer:digit conformabli:conform radicalli:radic
    differentli:differ vileli:vile analogousli:analog vietnamization:vietnam predication:predic operator:oper
    feudalism:feudal decisiveness:decis hopefulness:hope callousness:callous formaliti:formal sensitiviti:sensit
    sensibiliti:sensibl triplicate:triplic formative:form formalize:formal electriciti:electr electrical:electr
    goodness:good revival:reviv allowance:allow inference:infer airliner:airlin gyroscopic:gyroscop
    adjustable:adjust defensible:defens irritant:irrit replacement:replac adjustment:adjust dependent:depend
    adoption:adopt opinion:opinion homologou:homolog communism:commun activate:activ angulariti:angular
    effective:effect bowdlerize:bowdler probate:probat rate:rate cease:ceas controll:control roll:roll
    generalizations:gener oscillators:oscil possibly:possibli archaeology:archaeologi agreement:agreement
    dying:dy toy:toi is:is as:as films,:films, film's:film' 1980s:1980 cafés:café
"""
PORTER2_CASES = """
    consign:consign consigned:consign consignment:consign consistency:consist consistently:consist
    consolation:consol consolatory:consolatori consolingly:consol conspicuously:conspicu conspiracy:conspiraci
    conspirators:conspir constable:constabl constancy:constanc knackeries:knackeri kneaded:knead knightly:knight
    knitting:knit knives:knive ties:tie cries:cri gas:gas gaps:gap kiwis:kiwi cry:cri say:say by:by
    luxuriated:luxuri hopping:hop hoping:hope agreed:agre feed:feed generously:generous communism:communism
    skies:sky dying:die news:news innings:inning succeed:succeed youth:youth archaeology:archaeolog
"""


@pytest.mark.parametrize(
    ("stem", "examples"),
    [(porter.stem, PORTER_CASES), (porter2.stem, PORTER2_CASES)],
    ids=["1980", "2001"],
)
def test_published_examples(stem, examples):
    expected = dict(example.split(":") for example in examples.split())
    assert {word: stem(word) for word in expected} == expected


def test_splits_on_all_unicode_whitespace_and_no_other_characters(spark):
    spaces = "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u200a\u2028\u2029\u202f\u205f\u3000"
    expected = {
        f"{space}cats{space}the{space * 2}ponies{space}": "cat poni" for space in spaces
    }
    expected |= {
        f"cats{char}dogs": f"cats{char}dog" for char in "\x00\x1c\u180e\u200b\ufeff"
    } | {"": "", "the": ""}
    df = small_frame(spark, zip(expected), "text string")
    assert (
        dict(df.select("text", porter_stems(col("text"), ["the"])).collect())
        == expected
    )
