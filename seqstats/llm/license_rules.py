"""Rules that recognise licenses in text, in order of priority.

A line reads ``label | keyword | pattern``. Patterns see a text as lower-case words with one space
between them, so ``Version 2.0`` reads ``version 2 0``; they start and end at whole words. A rule
is tried only on texts that hold its keyword. Where one match lies inside another, that of the
earlier rule stays. The number in brackets is how sure the matches of the rules below it are.
"""

from __future__ import annotations

from dataclasses import dataclass

RULES = r"""
[1.0] identifier tags
agpl-3.0 | spdx | spdx license identifier agpl 3 0(?: only| or later)?
lgpl-2.0 | spdx | spdx license identifier lgpl 2 0(?: only| or later)?
lgpl-2.1 | spdx | spdx license identifier lgpl 2 1(?: only| or later)?
lgpl-3.0 | spdx | spdx license identifier lgpl 3 0(?: only| or later)?
gpl-1.0 | spdx | spdx license identifier gpl 1 0(?: only| or later)?
gpl-2.0 | spdx | spdx license identifier gpl 2 0(?: only| or later)?
gpl-3.0 | spdx | spdx license identifier gpl 3 0(?: only| or later)?
apache-1.1 | spdx | spdx license identifier apache 1 1
apache-2.0 | spdx | spdx license identifier apache 2 0
artistic-2.0 | spdx | spdx license identifier artistic 2 0
bsd-2-clause | spdx | spdx license identifier bsd 2 clause
bsd-3-clause | spdx | spdx license identifier bsd 3 clause
bsd-4-clause | spdx | spdx license identifier bsd 4 clause
0bsd | spdx | spdx license identifier 0bsd
bsl-1.0 | spdx | spdx license identifier bsl 1 0
busl-1.1 | spdx | spdx license identifier busl 1 1
cc0-1.0 | spdx | spdx license identifier cc0 1 0
cc-by-nc-nd | spdx | spdx license identifier cc by nc nd [1-4] [05]
cc-by-nc-sa | spdx | spdx license identifier cc by nc sa [1-4] [05]
cc-by-nc | spdx | spdx license identifier cc by nc [1-4] [05]
cc-by-nd | spdx | spdx license identifier cc by nd [1-4] [05]
cc-by-sa | spdx | spdx license identifier cc by sa [1-4] [05]
cc-by | spdx | spdx license identifier cc by [1-4] [05]
cddl-1.0 | spdx | spdx license identifier cddl 1 0
cddl-1.1 | spdx | spdx license identifier cddl 1 1
epl-1.0 | spdx | spdx license identifier epl 1 0
epl-2.0 | spdx | spdx license identifier epl 2 0
eupl-1.2 | spdx | spdx license identifier eupl 1 2
isc | spdx | spdx license identifier isc
mit | spdx | spdx license identifier mit
mit-0 | spdx | spdx license identifier mit 0
mpl-1.1 | spdx | spdx license identifier mpl 1 1
mpl-2.0 | spdx | spdx license identifier mpl 2 0
ms-pl | spdx | spdx license identifier ms pl
odbl-1.0 | spdx | spdx license identifier odbl 1 0
ofl-1.1 | spdx | spdx license identifier ofl 1 1
unlicense | spdx | spdx license identifier unlicense
wtfpl | spdx | spdx license identifier wtfpl
zlib | spdx | spdx license identifier zlib

[0.95] sentences from the licenses' own texts
mit | merchantability | permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files(?: \S+){1,140} merchantability
mit | hereby | permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files
bsl-1.0 | hereby | permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation
x11 | consortium | except as contained in this notice the name of the x consortium shall not be used in advertising
isc | fee | permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice
0bsd | fee | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
hpnd | fee | permission to use copy modify and distribute this software and its documentation for any purpose and without fee is hereby granted
postgresql | fee | permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted
bsd-4-clause | redistribution | redistribution and use in source and binary forms(?: \S+){1,120} all advertising materials mentioning features or use of this software must display
bsd-3-clause | redistribution | redistribution and use in source and binary forms(?: \S+){1,140} may be used to endorse or promote products derived from this software
bsd-2-clause | redistribution | redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met
apache-1.1 | acknowledgment | the end user documentation included with the redistribution if any must include the following acknowledgment this product includes software developed by the apache
apache-1.0 | acknowledgment | redistributions of any form whatsoever must retain the following acknowledgment this product includes software developed by the apache
apache-2.0 | contributor | subject to the terms and conditions of this license each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable
apache-2.0 | reproduction | terms and conditions for use reproduction and distribution 1 definitions license shall mean
agpl-3.0 | affero | gnu affero general public license version 3 19 november 2007
gpl-3.0 | gnu | gnu general public license version 3 29 june 2007
gpl-2.0 | gnu | gnu general public license version 2 june 1991
gpl-1.0 | gnu | gnu general public license version 1 february 1989
lgpl-3.0 | lesser | gnu lesser general public license version 3 29 june 2007
lgpl-2.1 | lesser | gnu lesser general public license version 2 1 february 1999
lgpl-2.0 | library | gnu library general public license version 2 june 1991
gfdl-1.3 | documentation | gnu free documentation license version 1 3 3 november 2008
gfdl-1.2 | documentation | gnu free documentation license version 1 2 november 2002
gpl-3.0 | copyleft | the gnu general public license is a free copyleft license for software and other kinds of works
gpl-2.0 | freedom | the licenses for most software are designed to take away your freedom to share and change it
agpl-3.0 | cooperation | designed specifically to ensure cooperation with the community in the case of network server software
mpl-2.0 | mozilla | this source code form is subject to the terms of the mozilla public license v 2 0
mpl-1.1 | mozilla | the contents of this file are subject to the mozilla public license version 1 1
mpl-1.0 | mozilla | the contents of this file are subject to the mozilla public license version 1 0
npl-1.1 | netscape | the contents of this file are subject to the netscape public license version 1 1
cddl-1.0 | development | the contents of this file are subject to the terms of the common development and distribution license
epl-2.0 | eclipse | this program and the accompanying materials are made available under the terms of the eclipse public license (?:v )?2 0
epl-1.0 | eclipse | this program and the accompanying materials are made available under the terms of the eclipse public license v1 0
cpl-1.0 | common | this program and the accompanying materials are made available under the terms of the common public license v1 0
epl-2.0 | eclipse | the accompanying program is provided under the terms of this eclipse public license
artistic-1.0 | artistic | the intent of this document is to state the conditions under which a package may be copied such that the copyright holder maintains some semblance of artistic control
artistic-2.0 | artistic | this license establishes the terms under which a given free software package may be copied modified distributed and or redistributed the intent is that the copyright holder maintains some artistic control
zlib | misrepresented | the origin of this software must not be misrepresented you must not claim that you wrote the original software
zlib | altered | altered source versions must be plainly marked as such and must not be misrepresented
libpng | png | the png reference library is supplied as is
unlicense | unencumbered | this is free and unencumbered software released into the public domain
wtfpl | fuck | you just do what the fuck you want to
beerware | beer | you can do whatever you want with this stuff if we meet some day and you think this stuff is worth it you can buy me a beer
ofl-1.1 | font | permission is hereby granted free of charge to any person obtaining a copy of the font software
ofl-1.1 | font | this font software is licensed under the sil open font license version 1 1
cc0-1.0 | waives | affirmer hereby overtly fully permanently irrevocably and unconditionally waives
cc0-1.0 | dedicated | the person who associated a work with this deed has dedicated the work to the public domain
cc-by-nc-sa | adapt | you are free to share(?: \S+){1,25} adapt(?: \S+){1,60} noncommercial(?: \S+){1,40} sharealike
ms-pl | accompanying | this license governs use of the accompanying software if you use the software you accept this license
json | evil | the software shall be used for good not evil
python-2.0 | python | python software foundation license version 2
php-3.01 | php | the php license version 3 01
openssl | openssl | this product includes software developed by the openssl project for use in the openssl toolkit
ssleay | eric | this product includes cryptographic software written by eric young
ijg | jpeg | this software is based in part on the work of the independent jpeg group
freetype | freetype | portions of this software are copyright \S+(?: \S+)? the freetype project
unicode | unicode | unicode inc hereby grants the right to freely use the information supplied in this file
w3c | licensee | by obtaining using and or copying this work you \S+ the licensee agree
busl-1.1 | licensor | the licensor hereby grants you the right to copy modify create derivative works redistribute and make non production use of the licensed work
elastic-2.0 | managed | you may not provide the software to third parties as a hosted or managed service
sspl-1.0 | service | if you make the functionality of the program or a modified version available to third parties as a service
odbl-1.0 | database | this database is made available under the open database license

[0.9] notices that name the license
apache-2.0 | apache | licensed under the apache license version 2 0
apache-2.0 | apache | licensed under (?:the )?apache (?:license )?(?:v )?2(?: 0)?
apache-1.1 | apache | licensed under the apache (?:software )?license version 1 1
mit | mit | licensed under (?:the |an )?(?:terms of the )?mit(?: license)?
mit | mit | released under (?:the |an )?(?:terms of the )?mit license
mit | mit | distributed under (?:the |an )?(?:terms of the )?mit license
isc | isc | licensed under the isc license
bsd-2-clause | bsd | licensed under the (?:2 clause|two clause|simplified) bsd license
bsd-3-clause | bsd | licensed under the (?:3 clause|three clause|new|modified|revised) bsd license
bsd | bsd | licensed under (?:the |a )?bsd(?: style)? license
bsd | bsd | use of this source code is governed by a bsd style license
agpl-3.0 | affero | under the terms of (?:version 3 of )?the gnu affero general public license
lgpl-2.1 | lesser | under the terms of the gnu lesser general public license(?: \S+){1,14} version 2 1
lgpl-3.0 | lesser | under the terms of the gnu lesser general public license(?: \S+){1,14} version 3
lgpl-2.0 | library | under the terms of the gnu library general public license(?: \S+){1,14} version 2
gpl-3.0 | gnu | under the terms of the gnu general public license(?: \S+){1,14} version 3
gpl-2.0 | gnu | under the terms of the gnu general public license(?: \S+){1,14} version 2
gpl-1.0 | gnu | under the terms of the gnu general public license(?: \S+){1,14} version 1
lgpl | lesser | licensed under the (?:gnu )?lesser general public license
gpl-3.0 | gnu | licensed under the gnu general public license(?: version| v)? ?3
gpl-2.0 | gnu | licensed under the gnu general public license(?: version| v)? ?2
gpl | gnu | licensed under the gnu general public license
gpl-3.0 | gplv3 | licensed under (?:the )?gplv3
gpl-2.0 | gplv2 | licensed under (?:the )?gplv2
gpl | gpl | licensed under (?:the )?gpl
gfdl | documentation | under the terms of the gnu free documentation license
mpl-2.0 | mozilla | licensed under the mozilla public license(?: version)? 2 0
epl-2.0 | eclipse | licensed under the eclipse public license(?: version| v)? 2 0
cddl | cddl | licensed under (?:the )?cddl
bsl-1.0 | boost | distributed under the boost software license version 1 0
eupl | eupl | licensed under the eupl
ms-pl | microsoft | licensed under the microsoft public license
ms-rl | microsoft | licensed under the microsoft reciprocal license
ofl-1.1 | sil | licensed under the sil open font license
zlib | zlib | licensed under the zlib(?: libpng)? license
unlicense | unlicense | licensed under the unlicense
wtfpl | wtfpl | licensed under the wtfpl
artistic | artistic | licensed under the artistic license
python-2.0 | python | licensed under the (?:psf|python software foundation) license
perl | perl | you can redistribute it and or modify it under the same terms as perl itself
ruby | ruby | you can redistribute it and or modify it under the same terms as ruby
cc-by-nc-nd | creative | licensed under a creative commons attribution non ?commercial no ?deriv(?:ative)?s?
cc-by-nc-sa | creative | licensed under a creative commons attribution non ?commercial share ?alike
cc-by-nc | creative | licensed under a creative commons attribution non ?commercial
cc-by-nd | creative | licensed under a creative commons attribution no ?deriv(?:ative)?s?
cc-by-sa | creative | licensed under a creative commons attribution share ?alike
cc-by | creative | licensed under a creative commons attribution
odbl-1.0 | odbl | licensed under the (?:open database license )?odbl
openrail | openrail | licensed under (?:the )?(?:\S+ )?openrail(?: m)?
llama | llama | licensed under the llama [0-9](?: [0-9])? community license
gemma | gemma | gemma is provided under and subject to the gemma terms of use

[0.8] addresses of license texts
apache-2.0 | apache | apache org licenses license 2 0
mit | opensource | opensource org licenses? mit
bsd-2-clause | opensource | opensource org licenses? bsd 2 clause
bsd-3-clause | opensource | opensource org licenses? bsd 3 clause
isc | opensource | opensource org licenses? isc
agpl-3.0 | gnu | gnu org licenses agpl(?: 3 0)?
lgpl | gnu | gnu org licenses lgpl
gfdl | gnu | gnu org licenses fdl
gpl | gnu | gnu org licenses(?: gpl)?
mpl-2.0 | mozilla | mozilla org mpl 2 0
mpl-1.1 | mozilla | mozilla org mpl(?: mpl 1 1)?
epl-1.0 | eclipse | eclipse org legal epl v10
epl-2.0 | eclipse | eclipse org legal epl (?:v20|2 0)
bsl-1.0 | boost | boost org license 1 0
unlicense | unlicense | unlicense org
wtfpl | wtfpl | wtfpl net
cc0-1.0 | creativecommons | creativecommons org publicdomain zero 1 0
public-domain | creativecommons | creativecommons org publicdomain mark 1 0
cc-by-nc-nd | creativecommons | creativecommons org licenses by nc nd [1-4] [05]
cc-by-nc-sa | creativecommons | creativecommons org licenses by nc sa [1-4] [05]
cc-by-nc | creativecommons | creativecommons org licenses by nc [1-4] [05]
cc-by-nd | creativecommons | creativecommons org licenses by nd [1-4] [05]
cc-by-sa | creativecommons | creativecommons org licenses by sa [1-4] [05]
cc-by | creativecommons | creativecommons org licenses by [1-4] [05]
odbl-1.0 | opendatacommons | opendatacommons org licenses odbl
pddl-1.0 | opendatacommons | opendatacommons org licenses pddl
odc-by-1.0 | opendatacommons | opendatacommons org licenses by

[0.6] names of licenses
agpl-3.0 | affero | affero general public license(?: version| v)? 3
agpl | affero | affero general public license
lgpl-3.0 | lesser | lesser general public license(?: version| v)? 3
lgpl-2.1 | lesser | lesser general public license(?: version| v)? 2 1
lgpl | lesser | lesser general public license
lgpl | library | library general public license
gpl-3.0 | general | general public license(?: version| v)? 3
gpl-2.0 | general | general public license(?: version| v)? 2
gpl | general | general public license
agpl | agpl | agpl(?: v?3(?: 0)?)?
lgpl | lgpl | lgpl(?: v?[23](?: [01])?)?
gpl-3.0 | gpl | gpl v?3(?: 0)?
gpl-2.0 | gpl | gpl v?2(?: 0)?
gpl-3.0 | gplv3 | gplv3
gpl-2.0 | gplv2 | gplv2
gfdl | documentation | gnu free documentation license
apache-2.0 | apache | apache (?:software )?license(?: version| v)? 2(?: 0)?
apache-2.0 | apache | apache 2 0(?: license)?
apache | apache | apache (?:software )?license
bsd-2-clause | bsd | bsd 2 clause
bsd-3-clause | bsd | bsd 3 clause
bsd-2-clause | simplified | simplified bsd license
bsd | bsd | bsd(?: style)? license
mit | mit | mit license
mit | expat | expat license
isc | isc | isc license
x11 | x11 | x11 license
mpl-2.0 | mozilla | mozilla public license(?: version| v)? 2(?: 0)?
mpl | mozilla | mozilla public license
epl | eclipse | eclipse public license
cddl | common | common development and distribution license
cpl-1.0 | common | common public license
ipl-1.0 | ibm | ibm public license
eupl | european | european union public licen[cs]e
osl-3.0 | open | open software license(?: version| v)? 3 0
afl-3.0 | academic | academic free license
ms-pl | microsoft | microsoft public license
bsl-1.0 | boost | boost software license
busl-1.1 | business | business source license
sspl-1.0 | server | server side public license
elastic-2.0 | elastic | elastic license(?: 2 0)?
ofl-1.1 | font | sil open font license
artistic | artistic | artistic license
zlib | zlib | zlib license
unlicense | unlicense | the unlicense
odbl-1.0 | database | open database license
ogl-3.0 | government | open government licen[cs]e
cc0-1.0 | cc0 | cc0(?: 1 0)?
cc-by-nc-nd | creative | creative commons attribution non ?commercial no ?deriv(?:ative)?s?
cc-by-nc-sa | creative | creative commons attribution non ?commercial share ?alike
cc-by-nc | creative | creative commons attribution non ?commercial
cc-by-nd | creative | creative commons attribution no ?deriv(?:ative)?s?
cc-by-sa | creative | creative commons attribution share ?alike
cc-by | creative | creative commons attribution
cc-by-nc-nd | cc | cc by nc nd(?: [1-4] [05])?
cc-by-nc-sa | cc | cc by nc sa(?: [1-4] [05])?
cc-by-nc | cc | cc by nc(?: [1-4] [05])?
cc-by-nd | cc | cc by nd(?: [1-4] [05])?
cc-by-sa | cc | cc by sa(?: [1-4] [05])?
cc-by | cc | cc by(?: [1-4] [05])?
cc | creative | creative commons(?: license)?

[0.4] claims and terms without a named license
proprietary | proprietary | proprietary and confidential
proprietary | unauthorized | unauthorized copying of this file via any medium is strictly prohibited
proprietary | reproduced | no part of this \S+ may be reproduced
proprietary | written | without the (?:prior |express )*written permission of the (?:publisher|author|copyright holder|copyright owner)
proprietary | license | this software is licensed not sold
reserved | reserved | all rights reserved
reserved | vorbehalten | alle rechte vorbehalten
reserved | réservés | tous droits réservés
reserved | reservados | todos los derechos reservados
reserved | reservados | todos os direitos reservados
public-domain | domain | released into the public domain
public-domain | domain | placed in the public domain
public-domain | domain | in the public domain
non-commercial | commercial | for non commercial use only
non-commercial | noncommercial | for noncommercial use only
research-only | research | for research purposes only
copyright | copyright | copyright (?:c |© )?(?:19|20)[0-9]{2}
"""


@dataclass(frozen=True)
class Rule:
    label: str
    keyword: str
    pattern: str
    confidence: float


def parse_rules(text: str) -> list[Rule]:
    """The rules of a text in the form of ``RULES``."""
    rules, confidence = [], 1.0
    for line in filter(None, map(str.strip, text.splitlines())):
        if line.startswith("["):
            confidence = float(line[1:].split("]")[0])
        else:
            label, keyword, pattern = line.split(" | ", 2)
            rules.append(Rule(label, keyword, pattern, confidence))
    return rules
