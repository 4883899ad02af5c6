"""Seawater density from the international equation of state EOS-80.

Coefficients are from Fofonoff and Millard (1983), UNESCO Technical Papers in Marine
Science 44. Each table maps a salinity exponent to the coefficients of a polynomial in temperature.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import lit, sqrt

# Specific heat in J/(kg K), and gravity in m/s2.
SPECIFIC_HEAT = 3991.87
GRAVITY = 9.80665
PASCALS_PER_DECIBAR = 1e4

# EOS-80 was fitted on the IPTS-68 temperature scale, but floats report ITS-90.
T68_PER_T90 = 1.00024

_SURFACE_DENSITY = {
    0: (999.842594, 6.793952e-2, -9.095290e-3, 1.001685e-4, -1.120083e-6, 6.536332e-9),
    1: (8.24493e-1, -4.0899e-3, 7.6438e-5, -8.2467e-7, 5.3875e-9),
    1.5: (-5.72466e-3, 1.0227e-4, -1.6546e-6),
    2: (4.8314e-4,),
}

# Secant bulk modulus coefficients for the constant, linear and quadratic terms in pressure.
_BULK_MODULUS = (
    {
        0: (19652.21, 148.4206, -2.327105, 1.360477e-2, -5.155288e-5),
        1: (54.6746, -0.603459, 1.09987e-2, -6.1670e-5),
        1.5: (7.944e-2, 1.6483e-2, -5.3009e-4),
    },
    {
        0: (3.239908, 1.43713e-3, 1.16092e-4, -5.77905e-7),
        1: (2.2838e-3, -1.0981e-5, -1.6078e-6),
        1.5: (1.91075e-4,),
    },
    {
        0: (8.50935e-5, -6.12293e-6, 5.2787e-8),
        1: (-9.9348e-7, 2.0816e-8, 9.1697e-10),
    },
)


def density(psal: Column, temp: Column, pres: Column) -> Column:
    """Compute in-situ density in kg/m3.

    Takes practical salinity, temperature in degrees Celsius and pressure in decibars.
    """
    t68, pres_bar = temp * T68_PER_T90, pres / 10
    bulk_modulus = _evaluate_polynomial(
        [_evaluate_coefficient_table(table, psal, t68) for table in _BULK_MODULUS],
        pres_bar,
    )
    return _evaluate_coefficient_table(_SURFACE_DENSITY, psal, t68) / (
        1 - pres_bar / bulk_modulus
    )


def heat_content(temperature_integral: Column) -> Column:
    """Compute heat content in GJ/m2 relative to 0 degrees Celsius.

    The input is temperature integrated over pressure in decibars. A layer's mass follows from the
    hydrostatic pressure difference, so density is not needed.
    """
    return temperature_integral * (SPECIFIC_HEAT * PASCALS_PER_DECIBAR / GRAVITY / 1e9)


def _evaluate_coefficient_table(
    table: Mapping[float, Sequence[float]], psal: Column, temp: Column
) -> Column:
    psal_powers = {0: lit(1.0), 1: psal, 1.5: psal * sqrt(psal), 2: psal * psal}
    first, *rest = (
        psal_powers[exponent] * _evaluate_polynomial(coefficients, temp)
        for exponent, coefficients in table.items()
    )
    return sum(rest, first)


def _evaluate_polynomial(
    coefficients: Sequence[float | Column], x: Column
) -> Column | float:
    constant, *higher_order = coefficients
    return (
        x * _evaluate_polynomial(higher_order, x) + constant
        if higher_order
        else constant
    )
