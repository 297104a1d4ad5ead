"""Default word lists. Operators that use them also accept custom lists as arguments."""

# The most common function words of each language.
_STOP_WORDS_BY_LANGUAGE = {
    "de": "als auch auf aus bei das dem den der des die ein eine er es für im in ist mit nicht sich sie und von zu",
    "en": "a an and are as at be by for from has have he if in is it not of on or she that the they this to was with",
    "es": "a al como con de del el en es la las lo los más no para pero por que se su un una y",
    "fr": "au avec ce dans de des du elle en est et il la le les ne par pas pour que qui se sur un une à",
}
STOP_WORDS = frozenset(
    word for words in _STOP_WORDS_BY_LANGUAGE.values() for word in words.split()
)

# English number words.
NUMBER_WORDS = frozenset("""
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion
    """.split())

# Units of length, mass, volume, time, speed, money and proportion.
UNITS = frozenset("""
    mm cm m km millimeter millimeters millimetre millimetres centimeter centimeters centimetre centimetres meter meters
    metre metres kilometer kilometers kilometre kilometres inch inches ft foot feet yard yards mile miles
    mg g kg gram grams kilogram kilograms ton tons tonne tonnes oz ounce ounces lb lbs pound pounds
    ml l liter liters litre litres cup cups pint pints gallon gallons
    second seconds min minute minutes h hour hours day days week weeks month months year years
    mph kph knots
    cent cents dollar dollars euro euros yen rupee rupees usd eur gbp
    percent degree degrees
    """.split())
