"""Numbers written out in Russian words, as column expressions.

An integer below 10^12 splits into four groups of three digits (billions,
millions, thousands, units).  Each group is spelled from literal word arrays
with ``element_at``; the group's unit word takes one of three plural forms
chosen by the group's last two digits.  Thousands are feminine ("одна
тысяча"), the other groups masculine; the unit of the whole number decides
the gender of the last group.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Russian number words.
ONES_MASC = ("", "один", "два", "три", "четыре", "пять", "шесть", "семь", "восемь", "девять")
ONES_FEM = ("", "одна", "две", "три", "четыре", "пять", "шесть", "семь", "восемь", "девять")
ONES_NEUT = ("", "одно", "два", "три", "четыре", "пять", "шесть", "семь", "восемь", "девять")
TEENS = ("десять", "одиннадцать", "двенадцать", "тринадцать", "четырнадцать", "пятнадцать",
         "шестнадцать", "семнадцать", "восемнадцать", "девятнадцать")
TENS = ("", "", "двадцать", "тридцать", "сорок", "пятьдесят", "шестьдесят", "семьдесят",
        "восемьдесят", "девяносто")
HUNDREDS = ("", "сто", "двести", "триста", "четыреста", "пятьсот", "шестьсот", "семьсот",
            "восемьсот", "девятьсот")
ZERO = "ноль"

# Group words in the three plural forms (1, 2-4, 5+): thousand, million, billion, trillion.
THOUSANDS = ("тысяча", "тысячи", "тысяч")
MILLIONS = ("миллион", "миллиона", "миллионов")
BILLIONS = ("миллиард", "миллиарда", "миллиардов")
TRILLIONS = ("триллион", "триллиона", "триллионов")

# Currency units in the three plural forms.
ROUBLES = ("рубль", "рубля", "рублей")
KOPECKS = ("копейка", "копейки", "копеек")

ONES_BY_GENDER = {"m": ONES_MASC, "f": ONES_FEM, "n": ONES_NEUT}


def _pick(words: tuple[str, ...], idx: Column) -> Column:
    """``words[idx]`` (0-based) as a column."""
    return F.element_at(F.array(*[F.lit(w) for w in words]), (idx + 1).cast("int"))


def plural_form(n: Column, forms: tuple[str, str, str]) -> Column:
    """The form of a unit after the integer ``n``: 1 → first, 2-4 → second, else third."""
    last2 = F.abs(n) % 100
    last = F.abs(n) % 10
    return (F.when((last2 >= 11) & (last2 <= 14), F.lit(forms[2]))
            .when(last == 1, F.lit(forms[0]))
            .when((last >= 2) & (last <= 4), F.lit(forms[1]))
            .otherwise(F.lit(forms[2])))


def _ones(o: Column, gender: str | Column) -> Column:
    """Word for the digit ``o`` in a gender given as 'm', 'f', 'n' or a column of those."""
    if isinstance(gender, str):
        return _pick(ONES_BY_GENDER[gender], o)
    arrays = {g: F.array(*[F.lit(w) for w in words]) for g, words in ONES_BY_GENDER.items()}
    chosen = F.when(gender == "f", arrays["f"]).when(gender == "n", arrays["n"]).otherwise(arrays["m"])
    return F.element_at(chosen, (o + 1).cast("int"))


def _plural_col(n: Column, forms: tuple[Column, Column, Column]) -> Column:
    """Like :func:`plural_form` with the three forms given as columns."""
    last2 = F.abs(n) % 100
    last = F.abs(n) % 10
    return (F.when((last2 >= 11) & (last2 <= 14), forms[2]).when(last == 1, forms[0])
            .when((last >= 2) & (last <= 4), forms[1]).otherwise(forms[2]))


def triple_words(n: Column, gender: str | Column = "m") -> Column:
    """Words for 0 <= n < 1000 ('' for 0)."""
    h = (n / 100).cast("int")
    t = ((n % 100) / 10).cast("int")
    o = (n % 10).cast("int")
    teen = t == 1
    parts = [
        F.when(h > 0, _pick(HUNDREDS, h)),
        F.when(teen, _pick(TEENS, o)).when(t > 1, _pick(TENS, t)),
        F.when(~teen & (o > 0), _ones(o, gender)),
    ]
    return F.concat_ws(" ", *parts)


def integer_words(n: Column, gender: str | Column = "m") -> Column:
    """Words for a non-negative integer (``ноль`` for 0); NULL from 10^15 up."""
    n = n.cast("bigint")
    t = F.floor(n / F.lit(1_000_000_000_000)).cast("bigint")
    b = (n / 1_000_000_000).cast("bigint") % 1000
    m = (n / 1_000_000).cast("bigint") % 1000
    k = (n / 1000).cast("bigint") % 1000
    u = n % 1000
    groups = [
        F.when(t > 0, F.concat_ws(" ", triple_words(t % 1000), plural_form(t, TRILLIONS))),
        F.when(b > 0, F.concat_ws(" ", triple_words(b), plural_form(b, BILLIONS))),
        F.when(m > 0, F.concat_ws(" ", triple_words(m), plural_form(m, MILLIONS))),
        F.when(k > 0, F.concat_ws(" ", triple_words(k, "f"), plural_form(k, THOUSANDS))),
        F.when(u > 0, triple_words(u, gender)),
    ]
    return F.when(n == 0, F.lit(ZERO)).when(t < 1000, F.concat_ws(" ", *groups))


def amount_in_words(amount: Column, capitalize: bool = False) -> Column:
    """Roubles in words with inflected unit, then kopecks as two digits with their unit.

    1021.02 → ``одна тысяча двадцать один рубль 02 копейки``.
    """
    cents = F.round(F.abs(amount), 2)
    rub = F.floor(cents).cast("bigint")
    kop = ((cents - rub) * 100).cast("int")
    words = integer_words(rub)
    text = F.when(words.isNotNull(), F.concat_ws(" ", words, plural_form(rub, ROUBLES),
                                                 F.lpad(kop.cast("string"), 2, "0"), plural_form(kop, KOPECKS)))
    text = F.when(amount < 0, F.concat(F.lit("минус "), text)).otherwise(text)
    if capitalize:
        text = F.concat(F.upper(F.substring(text, 1, 1)), F.substr(text, F.lit(2)))
    return text


# Fractions of a unit by number of decimals: tenths, hundredths, thousandths
# (forms after 1, 2-4, 5+), always feminine.
FRACTIONS = {
    1: ("десятая", "десятых", "десятых"),
    2: ("сотая", "сотых", "сотых"),
    3: ("тысячная", "тысячных", "тысячных"),
}
# Whole part joined to the fraction ("and").
AND_WORD = "и"


def quantity_in_words(qty: Column, unit_forms: tuple[Column, Column, Column] | tuple[str, str, str],
                      gender: str | Column, decimals: int = 3) -> Column:
    """A quantity in words with its unit: the unit follows the whole part, or, for a
    fractional quantity, the fraction in words ("… целых и N тысячных"), where the
    unit takes its genitive singular.  A negative quantity starts with ``минус``.
    """
    a = F.abs(qty)
    whole = F.floor(a).cast("bigint")
    frac = ((a - whole) * (10 ** decimals)).cast("bigint")
    scale_den = 10 ** decimals
    # Drop trailing zeros of the fraction: 0.500 → 5 tenths.
    digits = F.when(frac % 100 == 0, 1).when(frac % 10 == 0, 2).otherwise(3) if decimals == 3 else F.lit(decimals)
    num = (F.when(digits == 1, frac / (scale_den // 10)).when(digits == 2, frac / (scale_den // 100))
           .otherwise(frac)).cast("bigint")
    frac_word = (F.when(digits == 1, plural_form(num, FRACTIONS[1]))
                 .when(digits == 2, plural_form(num, FRACTIONS[2])).otherwise(plural_form(num, FRACTIONS[3])))
    whole_word = plural_form(whole, ("целая", "целых", "целых"))
    forms = tuple(F.lit(f) if isinstance(f, str) else f for f in unit_forms)
    whole_gender = F.when(frac == 0, gender if isinstance(gender, Column) else F.lit(gender)).otherwise(F.lit("f"))
    whole_text = integer_words(whole, whole_gender)
    plain = F.concat_ws(" ", whole_text, _plural_col(whole, forms))
    fractional = F.concat_ws(" ", whole_text, whole_word, F.lit(AND_WORD),
                             integer_words(num, "f"), frac_word, forms[1])
    text = F.when(frac == 0, plain).otherwise(fractional)
    return F.when(qty < 0, F.concat(F.lit("минус "), text)).otherwise(text)
