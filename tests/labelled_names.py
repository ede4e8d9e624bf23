"""Real area name variants missing from the built-in aliases, labelled with their ISO3 codes."""

COUNTRY_NAMES = {
    "ARE": ["UAE", "U.A.E.", "Utd. Arab Emirates"],
    "ARG": ["Argentine Republic"],
    "ASM": ["Samoa (US)", "Samoa, American"],
    "ATG": ["Antigua & Barb."],
    "AUS": ["Commonwealth of Australia"],
    "BIH": ["Bosnia-Herzegovina", "Bosnia and Herz."],
    "BOL": ["Plurinational State of Bolivia"],
    "BRA": ["Federative Republic of Brazil", "Brasil"],
    "CAF": ["Cent. Afr. Rep.", "CAR"],
    "CHN": ["People's Republic of China", "China (mainland)"],
    "COD": ["Congo (Democratic Republic of the)", "DRC", "Congo, D.R."],
    "COM": ["Union of the Comoros"],
    "DEU": ["Federal Republic of Germany", "Germany [2]"],
    "DMA": ["Commonwealth of Dominica"],
    "DOM": ["Dominican Rep."],
    "DZA": ["People’s Democratic Republic of Algeria"],
    "EGY": ["Arab Republic of Egypt"],
    "ESH": ["W. Sahara"],
    "ETH": ["Federal Democratic Republic of Ethiopia"],
    "FRA": ["French Republic", "France, metropolitan"],
    "FRO": ["Faeroe Islands"],
    "FSM": ["Federated States of Micronesia"],
    "GAB": ["Gabonese Republic"],
    "GBR": ["UK", "U.K."],
    "GMB": ["The Gambia"],
    "GNQ": ["Eq. Guinea", "Guinea, Eq."],
    "GRC": ["Hellenic Republic"],
    "GUY": ["Co-operative Republic of Guyana"],
    "HKG": ["China (Hong Kong)", "China, Hong Kong SAR"],
    "ITA": ["Italian Republic"],
    "KAZ": ["Kazakstan"],
    "KNA": ["St Kitts-Nevis"],
    "KOR": ["S. Korea", "Korea, South"],
    "LBN": ["Lebanese Republic"],
    "LKA": ["Democratic Socialist Republic of Sri Lanka"],
    "LUX": ["Grand Duchy of Luxembourg", "Luxemburg"],
    "MEX": ["United Mexican States"],
    "MHL": ["Marshall Is."],
    "MKD": ["N. Macedonia"],
    "MMR": ["Burma"],
    "MNP": ["N. Mariana Is."],
    "NER": ["Republic of the Niger"],
    "NGA": ["Nigeria, Federal Republic of"],
    "NZL": ["N. Zealand"],
    "OMN": ["Sultanate of Oman"],
    "PHL": ["Phillippines"],
    "PNG": ["Independent State of Papua New Guinea"],
    "PRK": ["Korea (N.)", "DPRK"],
    "PRT": ["Portuguese Republic"],
    "PYF": ["Fr. Polynesia"],
    "SDN": ["Republic of the Sudan"],
    "SSD": ["S. Sudan", "Sudan, South"],
    "TGO": ["Togolese Republic"],
    "TTO": ["Trin. & Tob."],
    "TWN": ["China, Taiwan Province of", "Taiwan, Republic of China"],
    "URY": ["Oriental Republic of Uruguay"],
    "VGB": ["Virgin Islands (British)", "Br. Virgin Is."],
    "VIR": ["US Virgin Is."],
    "ZAF": ["S. Africa"],
}

# Aggregates, subnational regions and former states, which have no country code.
OTHER_AREAS = [
    "Australia, New Zealand",
    "Australia and New Zealand",
    "Serbia and Montenegro",
    "Belgium-Luxembourg",
    "United States, Canada",
    "Sub-Saharan Africa (excluding South Africa)",
    "Southern Asia (excluding India)",
    "Latin America and the Caribbean",
    "Central Africa",
    "Central African States",
    "Southern Africa",
    "North America",
    "America",
    "Americas",
    "Arab States",
    "Small States",
    "Baltic States",
    "African Union",
    "European Union",
    "Soviet Union",
    "Polynesia",
    "Melanesia",
    "Channel Islands",
    "Virgin Islands",
    "Netherlands Antilles",
    "Czechoslovakia",
    "Sudan (former)",
    "Germany, East",
    "Yemen (South)",
    "Belgium (Flemish Community)",
    "United Kingdom (England and Wales)",
    "United Republic of Tanzania, Zanzibar",
    "Kingdom of Denmark, the Faroe Islands and Greenland",
    "Turkish Republic of Northern Cyprus",
    "N. Ireland",
    "New Mexico",
    "Georgia (US state)",
    "Siberia",
    "Iberia",
    "Bali",
    "World",
    "EU",
    "OECD",
]
