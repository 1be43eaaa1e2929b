"""Licence wording as templates, by SPDX licence identifier.

A region between <<beginOptional>> and <<endOptional>> may be missing.  <<var;match="...">>
stands for words that differ between copies: either .{m,n}, from m to n words of any kind,
or wordings parted by |.  All else is mandatory; case and punctuation don't count.
"""

TEMPLATES = [
    ("MIT", """
Permission is hereby granted, free of charge, to any person obtaining a copy of
<<var;match=".{1,12}">> (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software
is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice <<beginOptional>>(including the next paragraph)<<endOptional>> shall
be included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED
"AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO
EVENT SHALL <<var;match=".{1,20}">> BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY,
WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION
WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""),
    ("MIT", """
<<var;match="licensed|released|distributed|available">> under <<var;match="the|an|">> MIT License"""),
    ("BSD-2-Clause", """
Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: <<beginOptional>>1.<<endOptional>>
Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. <<beginOptional>>2.<<endOptional>> Redistributions
in binary form must reproduce the above copyright notice, this list of conditions and the
following disclaimer in the documentation and/or other materials provided with the
distribution. THIS SOFTWARE IS PROVIDED BY <<var;match=".{1,20}">> "AS IS" AND ANY EXPRESS
OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED."""),
    ("BSD-3-Clause", """
Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: <<beginOptional>>1.<<endOptional>>
Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. <<beginOptional>>2.<<endOptional>> Redistributions
in binary form must reproduce the above copyright notice, this list of conditions and the
following disclaimer in the documentation and/or other materials provided with the
distribution. <<beginOptional>>3.<<endOptional>> Neither the name of
<<var;match=".{1,20}">> nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission."""),
    ("ISC", """
Permission to use, copy, modify, <<var;match="and|and or">> distribute this software for any
purpose with or without fee is hereby granted, provided that the above copyright notice and
this permission notice appear in all copies."""),
    ("Apache-2.0", """
<<var;match="licensed|released|distributed|available">> under the Apache License
<<beginOptional>>Version<<endOptional>> 2.0 <<beginOptional>>(the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at
<<var;match="http|https">>://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable
law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the
License for the specific language governing permissions and limitations under the
License.<<endOptional>>"""),
    ("GPL-2.0-or-later", """
under the terms of the GNU General Public License as published by the Free Software Foundation;
either version 2 of the License, or (at your option) any later version."""),
    ("GPL-3.0-or-later", """
under the terms of the GNU General Public License as published by the Free Software Foundation,
either version 3 of the License, or (at your option) any later version."""),
    ("GPL-3.0-only", """
<<var;match="licensed|released|distributed|available">> under the GNU General Public License
<<beginOptional>>version<<endOptional>> <<var;match="3|3 0|v3">>"""),
    ("CC-BY-4.0", """
under <<var;match="a|the|">> <<var;match="CC BY|Creative Commons Attribution">> 4.0"""),
    ("CC-BY-SA-4.0", """
under <<var;match="a|the|">> <<var;match="CC BY-SA|Creative Commons Attribution ShareAlike|Creative Commons Attribution Share Alike">> 4.0"""),
    ("CC-BY-NC-4.0", """
under <<var;match="a|the|">> <<var;match="CC BY-NC|Creative Commons Attribution NonCommercial|Creative Commons Attribution Non Commercial">> 4.0"""),
]
