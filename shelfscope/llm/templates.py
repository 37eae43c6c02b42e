"""Column expressions that convert a text to a template of words and typed slots.

``Maria runs 12.5 km in two hours`` has the tokens ``maria runs 12.5 km in two hours`` and the
template ``<name> runs <number> <unit> in <number> <unit>``. A token's type depends only on the
token itself, so a passage has the same template in any context.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    lit,
    lower,
    regexp_extract_all,
    transform,
    upper,
    when,
    zip_with,
)

NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"

# Matches a word, a number with its separators, or a currency, percent or degree symbol.
TOKEN_PATTERN = r"[a-z\p{L}\p{M}]+|\p{Nd}+(?:[.,]\p{Nd}+){0,8}|[\p{Sc}%°]"

# Numbers that are spelled out.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen half
""".split()

# Units of length, area, mass, volume, time, speed, temperature, energy, data, currency and percent.
UNITS = """
    mm cm km ft yd mi millimeter millimeters centimeter centimeters meter meters metre metres
    kilometer kilometers kilometre kilometres inch inches foot feet yard yards mile miles
    acre acres hectare hectares
    mg kg lb lbs oz gram grams kilogram kilograms ounce ounces pound pounds ton tons tonne tonnes
    ml liter liters litre litres milliliter milliliters cup cups pint pints gallon gallons
    ms second seconds minute minutes hour hours day days week weeks month months year years
    mph kph
    ° degree degrees celsius fahrenheit kelvin
    joule joules calorie calories watt watts kwh volt volts
    kb mb gb tb byte bytes
    $ € £ ¥ ₹ dollar dollars cent cents euro euros yen rupee rupees usd eur gbp
    % percent
""".split()

# Words that often start a sentence, and so are capitalised without being names.
SENTENCE_OPENERS = """
    a after all an and are as at because before but by calculate can compute determine did do does
    each every explain find for from given he her his how i if in is it its let no not now of on or
    our she since so solve some suppose that the their then there these they this those to was we
    were what when where which while who why will with write you your
""".split()


def tokens(text: Column) -> Column:
    """Split a text into tokens, preserving case."""
    return regexp_extract_all(text, lit(TOKEN_PATTERN), 0)


def lowercase_tokens(raw_tokens: Column) -> Column:
    """Convert each token to lowercase."""
    return transform(raw_tokens, lambda token: lower(token))


def build_template(raw_tokens: Column, words: Column) -> Column:
    """Replace numbers, units and names in ``words``, the lowercased ``raw_tokens``, with slots.

    A name is any capitalised word that is neither a common sentence opener nor all uppercase.
    """

    def to_template_token(token: Column, word: Column) -> Column:
        is_capitalised = (token != word) & (token != upper(token))
        return (
            when(
                F.ascii(word).between(ord("0"), ord("9")) | word.isin(NUMBER_WORDS),
                NUMBER,
            )
            .when(word.isin(UNITS), UNIT)
            .when(is_capitalised & ~word.isin(SENTENCE_OPENERS), NAME)
            .otherwise(word)
        )

    return zip_with(raw_tokens, words, to_template_token)


def is_slot(part: Column) -> Column:
    """Return whether a template token is a slot."""
    return part.isin(NUMBER, NAME, UNIT)
